"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes the values of non-deterministic columns and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def collect_as_local_relation(df: DataFrame) -> DataFrame:
    """Collect ``df`` to the driver and return it as a local relation to avoid recomputation.

    Use only for results that are guaranteed to be small, such as one row per day or per file.
    """
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, deleted when the scratch scope or the application ends."""
    return f"{_scoped_scratch_dir.get() or _get_application_dir(spark)}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the block. For long-running jobs."""
    with TemporaryFolder(spark, _get_application_dir(spark)) as temp_dir:
        token = _scoped_scratch_dir.set(temp_dir.uri)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = TemporaryFolder(spark, checkpoint_dir).uri
    return _application_dirs[cache_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
