"""Row replication from per-row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def replicate_rows(
    df: DataFrame, num_copies: Column, portion: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times.

    Copies are generated in batches of up to ``portion`` rows distributed across all tasks, so a row
    with a very large count does not cause skew.
    """
    return (
        df.withColumn("_times", num_copies)
        .filter("_times > 0")
        .withColumn("_left", expr(f"explode(sequence(_times, 1, -{portion}))"))
        .repartition(*df.columns, "_left")
        .withColumn("_copy", expr(f"explode(sequence(1, least(_left, {portion})))"))
        .select(*df.columns)
    )
