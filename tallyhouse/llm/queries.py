"""Queries that run each corpus operator with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.html_extraction import extract_main_text, train_extractor
from tallyhouse.llm.jaccard_join import find_near_duplicates
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import cyclic_weights, plan_mix
from tallyhouse.llm.neighbours import build_index
from tallyhouse.llm.packing import pack_documents, training_costs
from tallyhouse.llm.pii import find_personal_data
from tallyhouse.llm.pii_labelers import BASE_PII_KINDS
from tallyhouse.llm.quality import QualityModel, train_quality_model
from tallyhouse.llm.words import ascii_lower

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2
SEQUENCE_COSTS = training_costs((512, 1024, 2048, 4096))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors, k=20).search(vectors.filter("vec_id % 20 = 0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, a base span digest, and all spans."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.selectExpr(
        "*", "filter(spans, s -> s.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licences per document: mention positions, all labels, and the top match score."""

    def format_labels_sql(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{format_labels_sql('mentions.label')} AS base_labels",
        f"{format_labels_sql('concat(mentions.label, notices.label)')} AS labels",
        "greatest(array_max(notices.containment), double(size(mentions) > 0)) AS score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4, threshold=0.85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, normalize=ascii_lower, keep="largest")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on the quality labels, holding out 20% of the ids."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 words."""
    return pack_documents(read_table(spark, data_dir, "documents"), SEQUENCE_COSTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document allocations for a mix 1.5 times the corpus size, capped at two passes."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_PASSES
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
