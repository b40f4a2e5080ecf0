"""Parquet tables with atomic commits.

Plain Parquet directories don't support upserts, and a failed overwrite loses the table. So Spark
always writes to a new directory, and a small versioned manifest lists the directories that make up
each table. A commit publishes the next manifest; until then readers see none of the new files.
Stored files are never modified or deleted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.operators.joins import filter_by_keys, fits_broadcast
from tallyhouse.operators.key_filter import FILTER_COLUMNS, KeyFilter, key_hash
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from tallyhouse.sources.files import HadoopPath, TemporaryFolder
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.tables import Table, to_ddl

_MANIFEST = "manifest.json"
_CHANGE_COLUMNS = {"_version": "bigint", "_removed": "boolean"}


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table while this transaction was open."""


class Warehouse:
    """The tables under one root directory, laid out as ``<schema>/<table>/``."""

    def __init__(self, spark: SparkSession, root: object) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._version = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def read(self, table: Table, *hidden_columns: str) -> DataFrame:
        """Read a table as of the latest commit. Use :meth:`snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table, *hidden_columns)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes to any number of tables and commit them atomically when the block exits."""
        base = self._latest_manifest()
        transaction = Transaction(self.spark, self.root, base)
        yield transaction
        updates = transaction.write_files()

        latest = base
        while any(updates.values()) and not self._publish(
            _merge_manifest(latest, base, updates)
        ):
            latest = self._latest_manifest()

    def _commit_folder(self, version: int) -> HadoopPath:
        return self.root / f"_commits/{version:012d}"

    def _latest_manifest(self) -> dict:
        # Versions are contiguous, so exponential search finds the latest without a directory listing.
        version, step = self._version, 1
        while step:
            if self._commit_folder(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        if version == 0:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads((self._commit_folder(version) / _MANIFEST).read_text())

    def _publish(self, manifest: dict) -> bool:
        """Try to commit the manifest. Return False if another job committed this version first."""
        text = json.dumps(manifest, indent=1)
        target = self._commit_folder(manifest["version"])
        # A rename can overwrite a file, but never a non-empty directory.
        temp_dir = self.root / f"_commits/_{uuid4().hex}"
        (temp_dir / _MANIFEST).write_text(text)
        with suppress(FileExistsError):
            temp_dir.move_to(target)
        return (target / _MANIFEST).read_text() == text


class Snapshot:
    """A view of the warehouse as of one commit. Its reads remain valid after later commits."""

    def __init__(self, spark: SparkSession, root: HadoopPath, manifest: dict) -> None:
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def tables(self) -> list[Table]:
        return [Table(**entry["table"]) for entry in self._manifest["tables"].values()]

    def exists(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress that ``job`` last saved with :meth:`Transaction.record`."""
        return self._manifest["progress"].get(job, default)

    def folders(self, table: Table) -> list[str]:
        """Return the absolute paths of the table's base and change directories."""
        entry = self._entry(table)
        return [self._absolute(folder) for folder in entry["rows"] + entry["changes"]]

    def read(self, table: Table, *hidden_columns: str) -> DataFrame:
        """Read the table, including any requested hidden columns. A missing table reads as empty."""
        df = self._rows(table)
        if self._knows_contested(table):
            df = self._overlay_contested(table, df, self._changes(table))
        elif self._entry(table)["changes"]:
            df = self._overlay(table, df, self._changes(table))
        return df.selectExpr(*table.columns, *hidden_columns)

    def appended_since(self, previous: Snapshot, table: Table) -> DataFrame | None:
        """Return rows appended since ``previous``, or None if the table has upserts or was rewritten."""
        entry = self._entry(table)
        previous_folders = previous.folders(table)
        if (
            entry["changes"]
            or self.folders(table)[: len(previous_folders)] != previous_folders
        ):
            return None
        return self._scan(
            table, entry["rows"][len(previous_folders) :], dict(table.columns)
        )

    def reading_shuffles(self, table: Table) -> bool:
        """Return whether merging upserts on read requires shuffling the whole table."""
        entry = self._entry(table)
        if entry["buckets"] or not entry["changes"] or self._knows_contested(table):
            return False
        return not fits_broadcast(self._changes(table).select(*table.key))

    def stored_row_count(self, table: Table, threshold: float = math.inf) -> int:
        """Count the rows in the table's files, including superseded rows.

        If the change rows alone reach ``threshold``, only those are counted.
        """
        change_count = self._changes(table).count()
        return (
            change_count
            if change_count >= threshold
            else change_count + self._rows(table).count()
        )

    def contested_hashes(self, table: Table) -> DataFrame:
        """Return the hashes of conflicting keys: those in both an upsert and another write.

        The result may include a few false positives.
        """
        change_hashes = self._changes(table).select(key_hash(table.key))
        matched_df, _ = KeyFilter.of(change_hashes).split(self._rows(table), table.key)
        conflict_hashes = matched_df.select(key_hash(table.key))
        if len(self._entry(table)["changes"]) > 1:
            duplicates = (
                change_hashes.groupBy(*change_hashes.columns)
                .count()
                .filter("count > 1")
            )
            conflict_hashes = conflict_hashes.unionByName(duplicates.drop("count"))
        return conflict_hashes

    def _entry(self, table: Table) -> dict:
        return self._manifest["tables"].get(table.name) or _empty_entry(table)

    def _absolute(self, folder: str) -> str:
        return folder if urlparse(folder).scheme else f"{self.root}/{folder}"

    def _rows(self, table: Table) -> DataFrame:
        entry = self._entry(table)
        if entry["buckets"]:
            [folder] = entry["rows"]
            return read_bucketed(
                self.spark, table, self._absolute(folder), entry["buckets"]
            )
        return self._scan(table, entry["rows"], table.stored_columns)

    def _changes(self, table: Table) -> DataFrame:
        columns = table.stored_columns | _CHANGE_COLUMNS
        return self._scan(table, self._entry(table)["changes"], columns)

    def _overlay(
        self, table: Table, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        unchanged_df = filter_by_keys(base_df, changes_df, table.key, "left_anti")
        if len(self._entry(table)["changes"]) > 1:
            changes_df = last_per_key(changes_df, table.key, "_version")
        return unchanged_df.unionByName(
            changes_df.filter("NOT _removed").drop(*_CHANGE_COLUMNS)
        )

    def _writes(self, table: Table) -> list[list[str]]:
        entry = self._entry(table)
        return [entry["rows"], entry["changes"]]

    def _knows_contested(self, table: Table) -> bool:
        return self.progress(_resolved_rows_table(table).name, {}).get(
            "writes"
        ) == self._writes(table)

    def _overlay_contested(
        self, table: Table, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        filter_table = _conflict_keys_table(table)
        resolved_table = _resolved_rows_table(table)
        conflict_filter = KeyFilter(
            self.read(filter_table), self.progress(resolved_table.name)["size"]
        )
        _, unchanged_df = conflict_filter.split(base_df, table.key)
        _, nonconflicting_changes_df = conflict_filter.split(changes_df, table.key)
        inserts_df = nonconflicting_changes_df.filter("NOT _removed").drop(
            *_CHANGE_COLUMNS
        )
        return unchanged_df.unionByName(inserts_df).unionByName(
            self.read(resolved_table)
        )

    def _scan(
        self, table: Table, folders: list[str], columns: dict[str, str]
    ) -> DataFrame:
        if not folders:
            nulls = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        reader = self.spark.read.schema(to_ddl(columns))
        if table.partition:
            reader = reader.option("basePath", self._absolute(table.folder))
        return reader.parquet(*map(self._absolute, folders))


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads see the state at the start of the transaction."""

    def __init__(self, spark: SparkSession, root: HadoopPath, manifest: dict) -> None:
        super().__init__(spark, root, manifest)
        self._updates: dict[str, dict] = {"tables": {}, "progress": {}}
        self._waiting_writes: list[Callable[[], None]] = []

    def create(self, table: Table) -> None:
        """Create the table and its schema if they don't exist."""
        if not self.exists(table):
            (self.root / table.folder).make_folder()
            self._draft(table)

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data with the table in place, without copying it."""
        folder = HadoopPath(self.spark, path).uri.removeprefix(f"{self.root}/")
        self._unbucketed_rows(table).append(folder)

    def adopt(self, table: Table, folder: HadoopPath, replace: bool = False) -> None:
        """Move a Parquet directory written by this job into the table, if the directory exists."""
        if replace:
            self._updates["tables"][table.name] = _empty_entry(table)
        folders = self._unbucketed_rows(table)
        if folder.exists():
            folders.append(f"{table.folder}/{_new_write_dir_name()}")
            folder.move_to(self.root / folders[-1])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Columns are matched by name and cast to the table's types."""
        df = _conform_to_schema(df, table)
        if table.sorted_by:
            df = df.sortWithinPartitions(table.sorted_by)
        self._write(table, df, self._unbucketed_rows(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._updates["tables"][table.name] = _empty_entry(table)
        self.append(table, df)

    def upsert(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by the table's key and delete the keys in ``removed``.

        Keys must be unique within a transaction. Only the changes are written, regardless of
        table size; they are merged on read until the table is compacted.
        """
        if not self.folders(table):
            self.append(table, df)
            return
        changes_df = _conform_to_schema(df, table).withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.selectExpr(*table.key, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = lit(self._manifest["version"] + 1).cast("bigint")
        self._write(
            table,
            changes_df.withColumn("_version", version),
            self._draft(table)["changes"],
        )

    def compact(self, table: Table) -> None:
        """Compact the table into a single write without changing its contents.

        A keyed table is bucketed by its key, so reads after later upserts never shuffle these rows.
        """
        df = self._rows(table)
        if table.key:
            self._rewrite_in_buckets(table, df)
            self._release_settled(table)
        elif table.sorted_by:
            self.replace(
                table, df.repartitionByRange(table.sorted_by, F.hash(*df.columns))
            )
        else:
            partition_columns = [table.partition] if table.partition else []
            self.replace(table, df.hint("rebalance", *partition_columns))

    def note_contested(self, table: Table, hashes: DataFrame) -> None:
        """Persist a key filter built from :meth:`contested_hashes` and the current rows matching it.

        The table's contents don't change. Until its next write, reads use these resolved rows in
        place of all rows matching the filter, so they scan each file once and need no shuffle.
        """
        filter_table = _conflict_keys_table(table)
        resolved_table = _resolved_rows_table(table)
        key_filter = KeyFilter.of(hashes)
        self.replace(filter_table, key_filter.blocks)
        conflict_filter = KeyFilter(self.written(filter_table), key_filter.size)
        base_df, _ = conflict_filter.split(self._rows(table), table.key)
        changes_df, _ = conflict_filter.split(self._changes(table), table.key)
        self.replace(resolved_table, self._overlay(table, base_df, changes_df))
        self.record(
            resolved_table.name,
            {"writes": self._writes(table), "size": conflict_filter.size},
        )

    def record(self, job: str, value: Any) -> None:
        """Record the progress of ``job``. It is committed atomically with the data."""
        self._updates["progress"][job] = value

    def changed_tables(self) -> list[Table]:
        """Return the tables that this transaction creates or writes to."""
        return [Table(**entry["table"]) for entry in self._updates["tables"].values()]

    def written(self, table: Table, *hidden_columns: str) -> DataFrame:
        """Flush pending writes and read back the rows this transaction has written to ``table``."""
        before = self._entry(table)
        after = self.write_files()["tables"].get(table.name, before)
        new_folders = {*after["rows"], *after["changes"]} - {
            *before["rows"],
            *before["changes"],
        }
        df = self._scan(
            table, sorted(new_folders), table.stored_columns | _CHANGE_COLUMNS
        )
        return df.filter("_removed IS NOT TRUE").selectExpr(
            *table.columns, *hidden_columns
        )

    def write_files(self) -> dict[str, dict]:
        """Run pending writes concurrently and return the manifest entries to publish."""
        run_concurrently(self.spark, self._waiting_writes)
        self._waiting_writes = []
        return self._updates

    def _draft(self, table: Table) -> dict:
        return self._updates["tables"].setdefault(
            table.name, deepcopy(self._entry(table))
        )

    def _unbucketed_rows(self, table: Table) -> list[str]:
        entry = self._draft(table)
        entry["buckets"] = None
        return entry["rows"]

    def _rewrite_in_buckets(self, table: Table, base_df: DataFrame) -> None:
        num_buckets = get_bucket_count(self.spark)
        folder = f"{table.folder}/{_new_write_dir_name()}"
        # Repartition up front so the join and the bucketed write share one shuffle.
        inputs = (
            df.repartition(num_buckets, *table.key)
            for df in (base_df, self._changes(table))
        )
        merged_df = self._overlay(table, *inputs)
        path = self._absolute(folder)
        self._draft(table).update(rows=[folder], changes=[], buckets=num_buckets)
        self._waiting_writes.append(
            lambda: write_bucketed(merged_df, table, path, num_buckets)
        )

    def _release_settled(self, table: Table) -> None:
        resolved_table = _resolved_rows_table(table)
        if self.folders(resolved_table):
            self._updates["tables"][resolved_table.name] = _empty_entry(resolved_table)
            self.record(resolved_table.name, {})

    def _write(self, table: Table, df: DataFrame, folders: list[str]) -> None:
        dir_name = _new_write_dir_name()

        def write_unpartitioned() -> None:
            df.write.parquet(self._absolute(f"{table.folder}/{dir_name}"))
            folders.append(f"{table.folder}/{dir_name}")

        def write_partitioned() -> None:
            with TemporaryFolder(self.spark, self.root) as temp_dir:
                df.write.mode("append").partitionBy(table.partition).parquet(
                    temp_dir.uri
                )
                for partition in temp_dir.names():
                    folder = f"{table.folder}/{partition}/{dir_name}"
                    (temp_dir / partition).move_to(self.root / folder)
                    folders.append(folder)

        self._waiting_writes.append(
            write_partitioned if table.partition else write_unpartitioned
        )


def _empty_entry(table: Table) -> dict:
    return {"table": asdict(table), "rows": [], "changes": [], "buckets": None}


def _conflict_keys_table(table: Table) -> Table:
    return Table(f"ops.contested_{table.name.replace('.', '_')}", FILTER_COLUMNS)


def _resolved_rows_table(table: Table) -> Table:
    return Table(f"ops.settled_{table.name.replace('.', '_')}", table.stored_columns)


def _new_write_dir_name() -> str:
    # The "w" prefix stops partition discovery from inferring a numeric type.
    return f"write=w{uuid4().hex}"


def _merge_manifest(latest: dict, base: dict, updates: dict[str, dict]) -> dict:
    """Rebase ``updates`` from ``base`` onto ``latest``, raising on a conflicting commit."""
    for section, entries in updates.items():
        for name in entries:
            if latest[section].get(name) != base[section].get(name):
                raise ConcurrentWriteError(f"{name} was changed by another job")
    sections = {
        section: latest[section] | entries for section, entries in updates.items()
    }
    return {"version": latest["version"] + 1, **sections}


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and any hidden ones in ``df``, cast to their declared types."""
    hidden_columns = {
        name: table.hidden[name] for name in df.columns if name in table.hidden
    }
    columns = {**table.columns, **hidden_columns}
    return df.selectExpr(
        *(f"CAST({name} AS {columns[name]}) AS {name}" for name in columns)
    )
