"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Pieces are hash-partitioned into shards of bounded size, each a
representative sample of the corpus, and a task packs one shard at a time. Only token counts are
shuffled, never the text.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.llm.words import word_count
from tallyhouse.sources.scratch import materialize

_PLACEMENT_COLUMNS = ("sequence", "offset", "capacity", "filled")
_SHARD_SHIFT = 32


def training_costs(
    lengths: Sequence[int], overhead: float = 64, attention_span: float = 32768
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost is the length plus a fixed ``overhead`` and a quadratic attention term, which doubles
    the per-token cost at ``attention_span``.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float],
    size: Column | None = None,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Pack documents so that every token is assigned to exactly one sequence.

    ``costs`` maps each allowed sequence length to its cost. ``size`` is a row's token count and
    defaults to the word count of ``text``.

    Returns one row per piece: ``doc_id``, the ``start`` and ``n_tokens`` of the piece within its
    document, its ``sequence_id`` and ``offset`` in that sequence, and the sequence's ``capacity``
    and ``filled`` tokens. Duplicate rows are each packed, and a null id is treated like any other.
    A row with no tokens or null text yields one empty piece with a null ``sequence_id``. Ties are
    broken by id, so the output is deterministic. Empty input returns an empty result.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    token_count = (
        word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    )
    sizes = docs.select(col("doc_id").cast("long"), token_count.alias("size"))
    doc_counts = materialize(
        sizes.groupBy("doc_id", "size")
        .count()
        .selectExpr(
            "*", f"greatest((size + {max_length - 1}) div {max_length}, 1) AS cuts"
        )
    )
    total_pieces = doc_counts.agg(F.sum(col("count") * col("cuts"))).first()[0] or 1
    num_shards = math.ceil(total_pieces / pieces_per_shard)

    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("n_tokens", "doc_id", "start")]
        )
        placements = pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
        for name, values in zip(_PLACEMENT_COLUMNS, zip(*placements)):
            pieces = pieces.append_column(name, pa.array(values, pa.int64()))
        return pieces

    pieces = _pieces(doc_counts, max_length, pieces_per_shard).selectExpr(
        "doc_id",
        "start",
        "n_tokens",
        f"pmod(xxhash64(doc_id, size, serial), {num_shards}) AS shard",
    )
    schema = ", ".join(
        f"{name} long" for name in [*pieces.columns, *_PLACEMENT_COLUMNS]
    )
    packed = pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    sequence_id = f"shiftleft(shard, {_SHARD_SHIFT}) + sequence AS sequence_id"
    return packed.selectExpr(
        "doc_id", "start", "n_tokens", sequence_id, *_PLACEMENT_COLUMNS[1:]
    )


def _pieces(doc_counts: DataFrame, max_length: int, batch_size: int) -> DataFrame:
    """Explode all copies of a row into numbered pieces, in two steps to bound array size."""
    return (
        doc_counts.selectExpr(
            "*", f"explode(sequence(0L, count * cuts - 1, {batch_size})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {batch_size}, count * cuts) - 1)) serial",
        )
        .selectExpr("*", f"serial % cuts * {max_length} AS start")
        .selectExpr("*", f"least(size - start, {max_length}) AS n_tokens")
    )


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[tuple]:
    """Pack by best-fit decreasing and return ``(sequence, offset, capacity, filled)`` per piece.

    ``sizes`` must be in ascending order. Each piece goes into the smallest gap that fits it. If
    there is none, a new sequence is opened at the length with the lowest expected cost per token.
    Finally, each sequence is resized to the cheapest length that fits its contents.
    """
    prefix_sums = [0, *accumulate(sizes)]
    gaps: list[tuple[int, int]] = []
    filled: list[int] = []
    placements: dict[int, tuple[int, int]] = {}

    def estimate_cost_per_token(length: int, index: int) -> float:
        num_fitting_pieces = bisect_right(sizes, length - sizes[index], hi=index)
        return costs[length] / min(
            length, sizes[index] + prefix_sums[num_fitting_pieces]
        )

    for index in reversed(range(bisect_right(sizes, 0), len(sizes))):
        size = sizes[index]
        if (best_fit_index := bisect_left(gaps, (size, 0))) < len(gaps):
            gap, sequence = gaps.pop(best_fit_index)
        else:
            _, gap = min(
                (estimate_cost_per_token(n, index), n) for n in costs if n >= size
            )
            sequence = len(filled)
            filled.append(0)
        placements[index] = sequence, filled[sequence]
        filled[sequence] += size
        if gap > size:
            insort(gaps, (gap - size, sequence))

    sequence_usage = [
        (min((costs[n], n) for n in costs if n >= used)[1], used) for used in filled
    ]
    return [
        (
            (*placements[index], *sequence_usage[placements[index][0]])
            if index in placements
            else (None,) * 4
        )
        for index in range(len(sizes))
    ]
