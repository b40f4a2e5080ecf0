"""Record linkage for duplicate accounts, which would otherwise be counted as new customers."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.names import normalize_name, edit_similarity, phonetic_key
from tallyhouse.models.regression import to_probability
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.sources.scratch import materialize

_NAME_COLUMNS = ("first_name", "last_name")
_PHONETIC_COLUMNS = {"first_name": "first_sound", "last_name": "last_sound"}
_IDENTITY_COLUMNS = (*_NAME_COLUMNS, "city_id")
_ACCOUNT_COLUMNS = ("customer_id", *_IDENTITY_COLUMNS)


def account_groups(staging: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by an exact match on name and city.

    Name matching ignores case and surrounding spaces. ``group_id`` is the group's minimum
    ``customer_id``; an unlinked customer forms a group of one. Matching accounts are linked to
    their minimum id rather than pairwise, so the edge count stays linear in the group size.
    """
    normalized_names = {
        name: expr(f"nullif(lower(trim({name})), '')") for name in _NAME_COLUMNS
    }
    identities = materialize(
        staging.select(*_ACCOUNT_COLUMNS).distinct().withColumns(normalized_names)
    )
    complete_identities = identities.dropna()
    shared_identities = (
        complete_identities.groupBy(*_IDENTITY_COLUMNS)
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("highest"))
        .filter("a < highest")
    )
    edges = lookup(
        complete_identities, shared_identities, _IDENTITY_COLUMNS, "inner"
    ).selectExpr("a", "customer_id AS b")

    components = connected_components(edges)
    groups = components.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("size")
    )
    customer_groups = lookup(components, groups, ["label"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        identities.select("customer_id")
        .distinct()
        .join(customer_groups, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


@dataclass(frozen=True)
class MatchPriors:
    """Prior probabilities for duplicate account matching.

    Attributes:
        second_accounts: the fraction of accounts whose owner has another account.
        first_name, last_name, city_id: the probability that the field agrees for a true match.
    """

    second_accounts: float = 0.05
    first_name: float = 0.98
    last_name: float = 0.85
    city_id: float = 0.8


# Identities are compared if they match on all fields of any blocking key. The last two keys cover
# people whose other name has changed or is missing.
_BLOCKING_KEYS = (
    ("first_sound", "last_sound"),
    ("first_name", "city_id"),
    ("last_name", "city_id"),
)

# Names at or below this similarity count as a full mismatch.
_MISMATCH_SIMILARITY = 0.5


def match_accounts(
    staging: DataFrame,
    d_customer: DataFrame,
    min_probability: float = 0.05,
    priors: MatchPriors = MatchPriors(),
    identities_per_chunk: int = 500,
) -> DataFrame:
    """Fuzzy-match account pairs, allowing for different scripts, accents and name changes.

    Scoring follows Fellegi and Sunter, "A theory for record linkage" (JASA 1969): agreement on a
    rare name or a small city weighs more than on a common one, and a missing name has zero weight.
    Every name and city an account has used is compared, and the best match per pair is returned.

    Accounts with the same name and city are scored once, as a single identity, and only identity
    pairs that reach ``min_probability`` are expanded to account pairs. All identities in a block
    are compared, two chunks per task, so ``identities_per_chunk`` does not affect the result.
    """
    account_identities = _get_normalized_identities(staging, d_customer)
    num_accounts = account_identities.select("customer_id").distinct().count()
    prior = lit(log(priors.second_accounts / max(num_accounts, 1)))
    agreement_probs = {field: getattr(priors, field) for field in _IDENTITY_COLUMNS}

    identities = account_identities.select(*_IDENTITY_COLUMNS).distinct()
    for field in _IDENTITY_COLUMNS:
        frequency = count_distinct("customer_id").alias(f"{field}_count")
        identities = lookup(
            identities, account_identities.groupBy(field).agg(frequency), [field]
        )
    # Prune by upper bound: the best possible match agrees on every field with a positive weight.
    max_weights = (
        greatest(_agreement_weight(*entry, num_accounts), lit(0))
        for entry in agreement_probs.items()
    )
    candidates = identities.filter(
        to_probability(sum(max_weights, prior)) >= min_probability
    )
    phonetic_keys = {
        phonetic_col: phonetic_key(name)
        for name, phonetic_col in _PHONETIC_COLUMNS.items()
    }

    comparison_cols = {
        f"{name}_similarity": _name_similarity(name) for name in _NAME_COLUMNS
    }
    comparison_cols["city_id_similarity"] = expr("double(city_id = other.city_id)")
    comparison_cols |= {
        f"{f}_count": greatest(f"{f}_count", f"other.{f}_count")
        for f in _IDENTITY_COLUMNS
    }
    log_odds = sum(
        (
            _log_likelihood_ratio(*entry, num_accounts)
            for entry in agreement_probs.items()
        ),
        prior,
    )
    matches = materialize(
        _generate_candidate_pairs(
            materialize(candidates.withColumns(phonetic_keys)), identities_per_chunk
        )
        .withColumns(comparison_cols)
        .select(
            struct(*_IDENTITY_COLUMNS).alias("one"),
            struct(*(f"other.{field}" for field in _IDENTITY_COLUMNS)).alias("two"),
            "first_name_similarity",
            "last_name_similarity",
            expr("city_id_similarity <=> 1 AS same_city"),
            to_probability(log_odds).alias("probability"),
        )
        .filter(col("probability") >= min_probability)
    )

    for side in ("one", "two"):
        accounts = account_identities.select(
            struct(*_IDENTITY_COLUMNS).alias(side), "customer_id"
        )
        matches = (
            matches.join(accounts, side)
            .drop(side)
            .withColumnRenamed("customer_id", side)
        )
    pair_keys = {
        "customer_id": greatest("one", "two"),
        "matched_customer_id": least("one", "two"),
    }
    account_pairs = (
        matches.filter("one != two").withColumns(pair_keys).drop("one", "two")
    )
    sort_key = struct(
        "probability", "first_name_similarity", "last_name_similarity", "same_city"
    )
    best_matches = last_per_key(account_pairs, list(pair_keys), sort_key)
    return best_matches.withColumn("is_match", col("probability") >= 0.5)


def _get_normalized_identities(staging: DataFrame, d_customer: DataFrame) -> DataFrame:
    accounts = staging.select(*_ACCOUNT_COLUMNS).union(
        d_customer.select(*_ACCOUNT_COLUMNS)
    )
    return materialize(
        accounts.distinct().withColumns(
            {name: normalize_name(name) for name in _NAME_COLUMNS}
        )
    )


def _generate_candidate_pairs(identities: DataFrame, chunk_size: int) -> DataFrame:
    """Pair each identity with itself and every ``other`` identity in its blocks, once per block."""
    key_exprs = (
        " || ' ' || ".join((str(i), *fields)) for i, fields in enumerate(_BLOCKING_KEYS)
    )
    block_expr = f"explode(array({', '.join(key_exprs)})) AS block"
    blocked = identities.selectExpr("struct(*) AS own", block_expr).filter(
        "block IS NOT NULL"
    )
    chunk_counts = blocked.groupBy("block").agg(
        ceil(count("*") / chunk_size).alias("chunks")
    )
    chunked = (
        lookup(blocked, materialize(chunk_counts.filter("chunks > 1")), ["block"])
        .fillna({"chunks": 1})
        .withColumn("chunk", pmod(xxhash64("own"), "chunks"))
    )
    left = chunked.selectExpr(
        "own", "block", "chunk AS low", "explode(sequence(chunk, chunks - 1)) AS high"
    )
    right = chunked.selectExpr(
        "own AS other", "block", "explode(sequence(0, chunk)) AS low", "chunk AS high"
    )
    pairs = left.join(right, ["block", "low", "high"]).filter(
        "low < high OR own <= other"
    )
    return pairs.select("own.*", "other")


def _name_similarity(name_col: str) -> Column:
    phonetic_col = _PHONETIC_COLUMNS[name_col]
    return edit_similarity(
        name_col,
        f"other.{name_col}",
        sound_alike=expr(f"{phonetic_col} = other.{phonetic_col}"),
    )


def _agreement_weight(field: str, agreement_prob: float, num_accounts: int) -> Column:
    return F.log(agreement_prob * num_accounts / col(f"{field}_count"))


def _log_likelihood_ratio(
    field: str, agreement_prob: float, num_accounts: int
) -> Column:
    """Return the match vs. non-match log-likelihood ratio for the field's similarity."""
    agree_weight = _agreement_weight(field, agreement_prob, num_accounts)
    disagree_weight = log(1 - agreement_prob)
    similarity = col(f"{field}_similarity")
    scaled_similarity = when(
        similarity > _MISMATCH_SIMILARITY,
        (similarity - _MISMATCH_SIMILARITY) / (1 - _MISMATCH_SIMILARITY),
    ).otherwise(0)
    weight = (
        scaled_similarity * agree_weight + (1 - scaled_similarity) * disagree_weight
    )
    return when(similarity.isNull(), 0).otherwise(weight)
