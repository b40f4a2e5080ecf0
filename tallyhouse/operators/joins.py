"""Many-to-one joins against lookup tables that may themselves be large."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.operators.hot_keys import has_hot_key
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, avoiding skew from hot keys.

    The lookup table is broadcast if it is within the session's threshold. Otherwise hot keys are
    salted across all partitions, and only their lookup rows are replicated for each salt.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The join keys must have the same
    types on both sides. ``counts`` optionally names a column of ``lookup_df`` with each key's row
    count, which avoids scanning ``df`` for hot keys.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    if counts:
        lookup_df = materialize(lookup_df)
    num_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = has_hot_key(lookup_df if counts else df, join_keys, counts)
    hashable_cols = [name for name, sql_type in df.dtypes if "map<" not in sql_type]
    # Hashing the input partition id spreads even exact duplicates and is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), lit(num_salts))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted_df = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salted_lookup_df = _with_join_hint(lookup_df).withColumn(
        "_salt", explode(all_salts)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Filter a wide ``df`` with a ``left_semi`` or ``left_anti`` join. Assumes no hot keys."""
    return df.join(_with_join_hint(keys_df.select(*join_keys)), list(join_keys), how)


def fits_broadcast(df: DataFrame, num_partitions: int = 1) -> bool:
    """Return whether ``df``'s size divided by ``num_partitions`` is within the broadcast threshold.

    Compares the optimizer's size estimate with ``spark.sql.autoBroadcastJoinThreshold``.
    """
    # PySpark can print these two values but has no public API that returns them.
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= limit * num_partitions
    )


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``df`` exceeds the broadcast threshold but its partitions don't.

    Spark would otherwise use a sort-merge join, which also sorts the much larger side.
    """
    if fits_broadcast(df) or not fits_broadcast(
        df, get_shuffle_partitions(df.sparkSession)
    ):
        return df
    return df.hint("shuffle_hash")
