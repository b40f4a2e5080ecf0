"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. ``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``. Every
stage except the last returns rows from its input with all columns unchanged, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries as production
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import cyclic_weights, mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.words import ascii_lower
from tallyhouse.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents. Null text is treated as empty."""
    return production.quality_model(spark, sf_dir).keep_good(
        docs, production.QUALITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs, normalize=ascii_lower)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling duplicates rows."""
    weights = cyclic_weights(docs, production.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, production.MIX_BUDGET, production.MAX_PASSES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words of every row, including upsampled copies, into training sequences."""
    return pack_documents(docs, production.SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet on shared storage."""
    docs = production.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
