"""Incremental aggregation with retractions, for when new rows change what earlier rows contribute.

A refund replaces its order line, and a second fact turns a new customer into a returning one.
Spark's streaming aggregations don't support retractions, so input rows are stored in an
append-only history table and each batch applies only its delta to the totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.streaming.reach import in_batch_range
from tallyhouse.tables import Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate whose measures are sums of independent per-entity contributions.

    Attributes:
        totals: the table of aggregated results.
        history: the append-only table of input rows processed so far.
        entity: the columns that identify an entity, such as an order line.
        tally: aggregates input rows into the key and measures of ``totals``.
        reach: a range column and the maximum distance at which rows can affect each other.
    """

    totals: Table
    history: Table
    entity: Sequence[str]
    tally: Callable[[DataFrame], DataFrame]
    reach: tuple[str, int]

    def add(
        self, tx: Transaction, batch_df: DataFrame, seen_at: DataFrame | None = None
    ) -> DataFrame:
        """Append ``batch_df`` to the history and return the updated totals for the affected keys.

        The history scan is limited to ranges around the batch's values of the ``reach`` column, or
        around those in ``seen_at`` if the caller knows where the entities appeared before.
        """
        tx.append(self.history, batch_df)
        batch_df = tx.written(self.history)
        if not tx.exists(self.history):
            return self.tally(batch_df)

        # Retract the affected entities' old contributions and add their new ones.
        history_df = self._earlier_rows(
            tx, batch_df, batch_df if seen_at is None else seen_at
        )
        keys = list(self.totals.key)
        additions_df = self.tally(history_df.unionByName(batch_df))
        measures = [name for name in additions_df.columns if name not in keys]
        retractions_df = self.tally(history_df).withColumns(
            {name: -col(name) for name in measures}
        )
        sum_exprs = (F.sum(name).alias(name) for name in measures)
        delta_df = (
            additions_df.unionByName(retractions_df).groupBy(*keys).agg(*sum_exprs)
        )

        stored_df = tx.read(self.totals, *self.totals.hidden)
        previous_df = stored_df.select(*keys, struct(*measures).alias("before"))
        update_exprs = (
            f"{name} + coalesce(before.{name}, 0) AS {name}" for name in measures
        )
        return materialize(
            delta_df.join(previous_df, keys, "left").selectExpr(*keys, *update_exprs)
        )

    def _earlier_rows(
        self, tx: Transaction, batch_df: DataFrame, seen_at: DataFrame
    ) -> DataFrame:
        column, margin = self.reach
        history_df = tx.read(self.history).filter(
            in_batch_range(column, seen_at, margin)
        )
        entity_keys_df = batch_df.select(*self.entity).distinct()
        return materialize(lookup(history_df, entity_keys_df, self.entity, "left_semi"))
