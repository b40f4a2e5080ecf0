"""Filter documents by id without shuffling the text of the whole corpus.

Ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast and probed
during the scan. The false positive rate grows with the number of ids, eventually degrading to a
full shuffle. Results are exact at any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

# Maximum number of bitmap rows, each holding one 64-bit word.
_BITMAP_WORDS = 1 << 20


def split_by_bitmap(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents by ``doc_id`` into possible matches for ``ids`` and definite non-matches."""
    word_index, bit_mask = _bitmap_position(col("doc_id"))
    bitmap = ids.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    probes = docs.select(row_struct(), word_index.alias("word"), bit_mask.alias("bit"))
    joined = probes.join(broadcast(bitmap), "word", "left")
    is_hit = expr("(coalesce(bits, 0) & bit) != 0")
    return joined.filter(is_hit).select("row.*"), joined.filter(~is_hit).select("row.*")


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Select documents whose ``doc_id`` is in ``ids``, with a false positive rate up to about 1/8.

    Text is shuffled only if there are too many ids for the bitmap alone to meet that rate.
    """
    ids = materialize(ids.select("doc_id"))
    candidates, _ = split_by_bitmap(docs, ids)
    if ids.count() <= 8 * _BITMAP_WORDS:
        return candidates
    return candidates.join(ids, "doc_id", "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``."""
    candidates, non_matches = split_by_bitmap(docs, ids)
    false_positives = candidates.join(ids.select("doc_id"), "doc_id", "left_anti")
    return non_matches.unionByName(false_positives)


def row_struct() -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    bit_index = pmod(xxhash64(doc_id.cast("long")), lit(64 * _BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    return shiftright(bit_index, 6), bit_mask
