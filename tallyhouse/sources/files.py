"""Path utilities for any file system the Spark session is configured to use."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed via the Hadoop FileSystem API with Spark's configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """List directory entries starting with ``prefix``, except those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(
            name for name in names if name.startswith(prefix) and name[0] not in "_."
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if not target.exists() and self._fs.rename(self._path, target._path):
            return
        if target.exists():
            raise FileExistsError(target.uri)
        raise OSError(f"could not move {self} to {target}")

    def replace(self, name: str, source: HadoopPath) -> None:
        """Replace the subdirectory ``name`` with ``source``, or remove it if ``source`` is missing.

        Existing data is backed up in the hidden ``_replaced`` directory and restored on failure.
        """
        target = self / name
        backup = self / f"_replaced/{name}/{uuid4().hex}"
        if target.exists():
            target.move_to(backup)
        try:
            if source.exists():
                source.move_to(target)
        except BaseException:
            if backup.exists() and not target.exists():
                backup.move_to(target)
            raise


class TemporaryFolder(HadoopPath):
    """A hidden temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: object) -> None:
        super().__init__(spark, f"{parent}/_tallyhouse-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
