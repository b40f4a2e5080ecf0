"""Reconciliation of the fact table with staging after duplicate loads and late-arriving refunds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from tallyhouse.functions.dates import is_in_calendar
from tallyhouse.operators.copies import replicate_rows
from tallyhouse.operators.joins import filter_by_keys, lookup
from tallyhouse.operators.ordered import order_within_groups
from tallyhouse.operators.surrogate_keys import with_surrogate_keys
from tallyhouse.plans.facts import to_facts
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.tables import F_SALES, FACT_VALUE_COLUMNS, STAGING


def repair_facts(tx: Transaction) -> DataFrame:
    """Apply and return the minimal deletes and inserts that reconcile the facts with staging.

    Facts are matched to order lines by value only. Among duplicates, the oldest facts are kept.
    """
    existing_df = tx.read(F_SALES, "uniq_id")
    expected_df = to_facts(tx.read(STAGING).filter(is_in_calendar("date_time")))
    mismatches_df = materialize(
        existing_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*FACT_VALUE_COLUMNS)
        .agg(count_if(col("id").isNull()).alias("wanted"), count("id").alias("held"))
        .filter("wanted != held")
    )
    surplus_df = mismatches_df.filter("held > wanted")
    missing_df = mismatches_df.filter("held < wanted")
    inserts_df = replicate_rows(missing_df, expr("wanted - held")).select(
        *FACT_VALUE_COLUMNS
    )
    changes_df = inserts_df.selectExpr(
        "'insert' AS action", "CAST(NULL AS bigint) AS deleted_id", "*"
    )

    if not surplus_df.isEmpty():
        deletes_df = materialize(_find_surplus_duplicates(existing_df, surplus_df))
        tx.replace(
            F_SALES, filter_by_keys(existing_df, deletes_df, ["id"], "left_anti")
        )
        changes_df = changes_df.union(deletes_df.selectExpr("'delete'", "*"))
    if not missing_df.isEmpty():
        tx.append(F_SALES, with_surrogate_keys(inserts_df, existing_df))
    return changes_df


def _find_surplus_duplicates(
    existing_df: DataFrame, surplus_df: DataFrame
) -> DataFrame:
    """Return the facts beyond the first ``wanted`` in each group of duplicates, ranked by id."""
    # Joining on a struct makes the comparison null-safe.
    join_key = struct(*FACT_VALUE_COLUMNS).alias("values")
    expected_counts_df = surplus_df.select(join_key, "wanted")
    duplicates_df = lookup(
        existing_df.select("id", join_key), expected_counts_df, ["values"], "inner"
    )
    duplicates_df = materialize(duplicates_df.select("id", "values.*", "wanted"))
    return (
        order_within_groups(duplicates_df, ["id"], group=list(FACT_VALUE_COLUMNS))
        .with_running_sums(copies=lit(1))
        .rows.filter("copies_so_far > wanted")
        .select(*F_SALES.columns)
    )
