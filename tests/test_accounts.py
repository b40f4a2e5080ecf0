"""Tests for duplicate account detection. All customer data is synthetic."""

from itertools import combinations
from random import Random

import pyarrow as pa

from tallyhouse.functions.names import normalize_name, phonetic_key
from tallyhouse.models.accounts import account_groups, match_accounts
from tallyhouse.tables import D_CUSTOMER, STAGING
from tests.support import make_df, make_order_line, rows_of

# Each pair holds the names on two accounts that belong to the same person.
SAME_PERSON = [
    (("Наталья", "Щукина"), ("Natalia", "Shchukina")),
    (("Алексей", "Волынский"), ("Aleksey", "Volynskiy")),
    (("Zoë", "Müller-Łoś"), ("ZOE", "Muller Los")),
    (("Philippa", "Thorsen"), ("Filipa", "Torsen")),
]
LIKELY_SAME_PERSON = [
    (("Quilla", "Brandt"), ("Quilla", "Okonkwo")),
    (("Ottoline", "Vexley"), (None, "Vexley")),
]


def make_account_line(customer_id: int, names: tuple, city_id: int) -> dict:
    identity = {"first_name": names[0], "last_name": names[1], "city_id": city_id}
    return make_order_line(
        f"{customer_id} {city_id}", id=1, customer_id=customer_id, **identity
    )


def test_normalizes_names_and_computes_phonetic_keys(spark):
    names = pa.table({"name": ["Алексей", "Alexei", " Éloïse-Æ ", "- ", None]})
    normalized_df = spark.createDataFrame(names).select(
        normalize_name("name").alias("plain")
    )
    assert rows_of(normalized_df.select("plain", phonetic_key("plain"))) == [
        (None, None),
        (None, None),
        ("aleksei", "alks"),
        ("alexei", "alks"),
        ("eloiseae", "als"),
    ]


def test_groups_accounts_transitively_by_name_and_city(spark):
    lines = [
        make_account_line(5, ("ΟΔΥΣ", "Holt"), 1),
        make_account_line(9, (" οδυς ", "HOLT"), 1),
        make_account_line(9, ("Ada", "Lind"), 2),
        make_account_line(3, ("Ada", "Lind"), 2),
        make_account_line(4, ("Ada", "Lind"), 3),
        make_account_line(6, ("Adá", "Lind"), 2),
        make_account_line(7, (" ", "Lind"), 2),
        make_account_line(8, (" ", "Lind"), 2),
    ]
    groups = rows_of(account_groups(make_df(spark, STAGING, lines)))
    assert groups == [
        (3, 3, 3),
        (4, 4, 1),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
        (9, 3, 3),
    ]


def test_matches_duplicates_but_not_unrelated_accounts_or_common_names(spark):
    rng = Random(1)

    def generate_name() -> str:
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4)
        )

    unrelated_rows = [
        make_account_line(1000 + n, (generate_name(), generate_name()), n % 40)
        for n in range(1000)
    ]
    common_name_rows = [
        make_account_line(3000 + n, ("Guest", "Checkout"), 1) for n in range(500)
    ]
    pairs = list(enumerate(SAME_PERSON + LIKELY_SAME_PERSON))
    existing_rows = [
        make_account_line(2 * n, old_name, 10 + n) for n, (old_name, _) in pairs
    ]
    new_rows = [
        make_account_line(2 * n + 1, new_name, 10 + n) for n, (_, new_name) in pairs
    ]
    matches_df = match_accounts(
        make_df(spark, STAGING, unrelated_rows + common_name_rows + new_rows),
        make_df(spark, D_CUSTOMER, existing_rows),
    )

    actual = rows_of(matches_df, "matched_customer_id", "customer_id", "probability")
    assert [row[:2] for row in actual] == [(2 * n, 2 * n + 1) for n, _ in pairs]
    strong_matches = actual[: len(SAME_PERSON)]
    likely_matches = actual[len(SAME_PERSON) :]
    assert min(row[2] for row in strong_matches) > 0.5
    assert max(row[2] for row in likely_matches) < max(row[2] for row in strong_matches)


def test_scores_all_pairs_in_block_regardless_of_ids_or_chunk_size(spark):
    rng = Random(2)
    first_names = ["Ottoline", "Boris", "Quilla", None]
    last_names = ["Vexley", "Brandt", "Okonkwo", None]
    people = [
        (rng.choice(first_names), rng.choice(last_names), rng.randrange(3))
        for _ in range(40)
    ]

    def score_pairs(ids: list[int], **options) -> dict:
        lines = [
            make_account_line(customer_id, person[:2], person[2])
            for customer_id, person in zip(ids, people)
        ]
        input_dfs = make_df(spark, STAGING, lines), make_df(spark, D_CUSTOMER, [])
        matches = match_accounts(*input_dfs, **options).collect()
        return {
            frozenset(map(ids.index, pair[:2])): pair.probability for pair in matches
        }

    all_scores = score_pairs(list(range(40)), min_probability=0)
    assert set(all_scores) == {
        frozenset((a, b))
        for a, b in combinations(range(40), 2)
        if sum(x == y and x is not None for x, y in zip(people[a], people[b])) >= 2
    }
    expected = {pair: score for pair, score in all_scores.items() if score >= 0.02}
    random_ids = rng.sample(range(1000), 40)
    assert (
        expected
        and score_pairs(random_ids, min_probability=0.02, identities_per_chunk=1)
        == expected
    )
