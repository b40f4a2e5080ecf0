"""Helpers for building small synthetic test corpora."""

import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row key size score hash content count place word bit bits label shard copies
    keep_id spans start value kind node block dims record_id threshold passes _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Élan ÉLAN",
    "élan élan",
    "a b\x1cc\x00d",
    "😀 x",
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def prose(rng: Random, num_words: int) -> str:
    syllables = "ka lo mi ne ru sa te vo pi da".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from ``(doc_id, text[, source])`` rows and append ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return with_conflicting_columns(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def make_label_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
