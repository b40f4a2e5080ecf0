"""Running sums and lag/lead for groups of any size.

A window function sorts each group in one task, which fails for a global ordering or a hot key. This
module range-partitions such groups into evenly sized chunks and applies windows within each chunk.
The results are then adjusted using one summary row per group and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.hot_keys import has_hot_key
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_CHUNK = "_chunk"
_IS_BOUNDARY = "_is_cut"
_FRAME_ENDS = {"so_far": Window.currentRow, "total": Window.unboundedFollowing}


def order_within_groups(
    df: DataFrame, order_by: Sequence[str], group: Sequence[str] = ()
) -> OrderedRows:
    """Order each group by ``order_by`` (ascending, nulls first), which must be unique in a group.

    With a ``group``, ``df`` is scanned several times; materialize it if it is expensive to compute.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    is_hot = has_hot_key(df, group) if group else lit(True)
    hot_df = df.filter(is_hot).repartitionByRange(*group, *order_by)
    # Range bounds are sampled, so materialize to ensure both plan branches see the same chunks.
    chunked_df = materialize(hot_df.withColumn(_CHUNK, spark_partition_id()))
    chunked_df = chunked_df.withColumn(_IS_BOUNDARY, lit(True))
    if group:
        unsplit_cols = {
            _CHUNK: pmod(F.hash(*group), lit(num_partitions)),
            _IS_BOUNDARY: lit(False),
        }
        chunked_df = chunked_df.unionByName(
            df.filter(~is_hot).withColumns(unsplit_cols)
        )
    return OrderedRows(
        chunked_df.repartitionById(num_partitions, _CHUNK), group, order_by
    )


@dataclass(frozen=True)
class OrderedRows:
    """The result of :func:`order_within_groups`. Each method adds columns to :attr:`rows`."""

    chunked: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(_CHUNK, _IS_BOUNDARY)

    def with_running_sums(self, **values: Column) -> OrderedRows:
        """Add the inclusive running sum ``<name>_so_far`` and the group total ``<name>_total``.

        The values must not be null.
        """
        carry_cols, output_cols = {}, {}
        for suffix, frame_end in _FRAME_ENDS.items():
            across_chunks = self._pieces().rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            within_chunk = self._within_piece().rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            for name, value in values.items():
                output_name = f"{name}_{suffix}"
                carry_cols[f"_{output_name}"] = F.sum(name).over(across_chunks) - col(
                    name
                )
                chunk_offset = expr(f"coalesce(_{output_name}, 0)")
                output_cols[output_name] = (
                    F.sum(value).over(within_chunk) + chunk_offset
                )
        chunk_aggs = [F.sum(value).alias(name) for name, value in values.items()]
        return self._extend(chunk_aggs, carry_cols, output_cols)

    def with_neighbours(self, *columns: str) -> OrderedRows:
        """Add ``previous`` (lag) and ``next`` (lead) structs of ``columns``, null at group edges."""
        value = struct(*columns)
        sort_key = struct(*self.order)
        chunk_aggs = [
            min_by(value, sort_key).alias("head"),
            max_by(value, sort_key).alias("tail"),
        ]
        across_chunks = self._pieces()
        within_chunk = self._within_piece()
        carry_cols = {
            "_previous": lag("tail").over(across_chunks),
            "_next": lead("head").over(across_chunks),
        }
        output_cols = {
            "previous": coalesce(lag(value).over(within_chunk), "_previous"),
            "next": coalesce(lead(value).over(within_chunk), "_next"),
        }
        return self._extend(chunk_aggs, carry_cols, output_cols)

    def _within_piece(self) -> WindowSpec:
        # Including the flag in the partition keys lets Spark push filters on it below the window.
        return Window.partitionBy(*self.group, _CHUNK, _IS_BOUNDARY).orderBy(
            *self.order
        )

    def _pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_CHUNK)

    def _extend(
        self,
        chunk_aggs: list[Column],
        carry_cols: dict[str, Column],
        output_cols: dict[str, Column],
    ) -> OrderedRows:
        chunk_key = struct(*self.group, _CHUNK)
        # Safe to broadcast: one row per chunk plus one per hot group, regardless of data size.
        carry_df = (
            self.chunked.filter(_IS_BOUNDARY)
            .groupBy(*self.group, _CHUNK)
            .agg(*chunk_aggs)
            .withColumns({"_piece": chunk_key, **carry_cols})
            .select("_piece", *carry_cols)
        )
        result_df = (
            self.chunked.withColumn("_piece", when(col(_IS_BOUNDARY), chunk_key))
            .join(broadcast(carry_df), "_piece", "left")
            .withColumns(output_cols)
            .drop("_piece", *carry_cols)
        )
        return replace(self, chunked=result_df)
