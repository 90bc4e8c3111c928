"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are in place, and retrying an
append creates duplicates. To avoid both, each write goes to its own folder and only becomes visible
once a versioned manifest references it::

    <table>/data/_write=<id>/date=2024-04-07/part-....parquet
    <table>/versions/0000000003.json

A job that fails midway leaves the previous version intact. This module never deletes data; see
:meth:`Table.unused_folders`. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from loamflow.sources.files import Folder, TemporaryFolder

Day = str | None
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_MANIFEST = {"version": 0, "day_column": None, "writes": {}, "loads": {}}


class LoadTransaction(NamedTuple):
    """Idempotency key for a commit: a source name and an increasing sequence number.

    ``notes`` holds JSON metadata to persist in the manifest, such as the last processed id.
    """

    source: str
    number: int = 0
    notes: Mapping[str, object] = {}


class Table:
    """A snapshot of the table at ``path`` when opened, plus any commits made through this instance.

    If ``known_version`` is given, search forward from it for the latest version instead of listing all versions.
    """

    def __init__(self, spark: SparkSession, path: str, known_version: int = 0):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Folder(spark, f"{self.path}/versions")
        while known_version and self._versions.has(
            _version_filename(known_version + 1)
        ):
            known_version += 1
        manifest_file = (
            _version_filename(known_version)
            if known_version
            else self._versions.last_match("[0-9]*.json")
        )
        self._state = (
            json.loads(self._versions.read_text(manifest_file))
            if manifest_file
            else _EMPTY_MANIFEST
        )

    @property
    def version(self) -> int:
        """The current version, incremented on each commit; 0 if the table does not exist."""
        return self._state["version"]

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        self._require_table()
        return StructType.fromJson(self._state["schema"])

    @property
    def day(self) -> Column:
        """The date partition column, or a null date if the table is unpartitioned."""
        return (
            col(self._state["day_column"])
            if self._state["day_column"]
            else lit(None).cast("date")
        )

    @property
    def is_empty(self) -> bool:
        """Whether the manifest references no data folders."""
        return not self._state["writes"]

    @property
    def notes(self) -> dict:
        """Metadata from committed loads, with the latest value for each key."""
        return self._state.get("notes", {})

    def create(
        self,
        schema: StructType,
        day_column: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> "Table":
        """Create the table if missing, partitioned by ``day_column`` with files sorted by ``sort_by``."""
        if not self.version:
            self._publish(
                schema=schema.jsonValue(), day_column=day_column, sort_by=list(sort_by)
            )
        return self

    def has_load(self, load: LoadTransaction | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return (
            load is not None
            and self._state["loads"].get(load.source, -1) >= load.number
        )

    def days_of(self, df: DataFrame) -> list[Day]:
        """Return the distinct partition dates in ``df``, collecting at most one row per calendar day."""
        days_df = df.select(self.day.alias("day")).distinct()
        return [day for (day,) in days_df.selectExpr("string(day)").collect()]

    def days_between(self, start_date: str, end_date: str = "9999-12-31") -> list[Day]:
        """Return the partition dates in the inclusive range, using the manifest instead of listing folders."""
        days = {
            folder.partition("=")[2]
            for folders in self._state["writes"].values()
            for folder in folders
        }
        return sorted(day for day in days if start_date <= day <= end_date)

    def read(
        self, days: Collection[Day] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table. If ``days`` is given, other partitions are pruned before file listing.

        ``with_file`` adds a ``_file`` struct with the ``path`` and ``size`` of each row's source file.
        """
        writes = self._state["writes"]
        if days is not None:
            selected_partitions = self._folder_names(days)
            writes = _filter_writes(
                writes, lambda folder: folder in selected_partitions
            )
        return self._scan(writes, with_file)

    def append(
        self,
        df: DataFrame,
        load: LoadTransaction | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Append ``df``, matching columns by name. Skip the write if ``load`` is already committed.

        If ``rebalance`` is false, output files follow the existing partitioning of ``df``.
        """
        if not self.has_load(load):
            self._publish(
                load, writes=self._write(df, rebalance) | self._state["writes"]
            )

    def replace(
        self,
        df: DataFrame,
        load: LoadTransaction | None = None,
        *,
        days: Collection[Day] | None = None,
        rebalance: bool = True,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``days``, with ``df``.

        ``check`` receives the data read back from the new files and can raise to abort the commit.
        """
        if self.has_load(load):
            return
        writes = self._write(df, rebalance)
        if check:
            check(self._scan(writes))
        if days is not None:
            replaced_partitions = self._folder_names(days)
            writes |= _filter_writes(
                self._state["writes"], lambda folder: folder not in replaced_partitions
            )
        self._publish(load, writes=writes)

    def draft_folder(self) -> TemporaryFolder:
        """Create a staging folder on the table's file system for use with :meth:`replace_from`."""
        return TemporaryFolder(self.spark, self._data.path, "draft")

    def replace_from(
        self, staging_folder: TemporaryFolder, name: str, schema: StructType
    ) -> None:
        """Overwrite the table with the Parquet data in subfolder ``name`` of ``staging_folder``.

        The files are moved without being rewritten, unless the table is partitioned or sorted.
        """
        df = self.spark.read.schema(schema).parquet(f"{staging_folder.path}/{name}")
        self.create(df.schema)._require_fit(df)
        if self._state["day_column"] or self._state["sort_by"]:
            self.replace(df)
        else:
            write_name = _generate_write_name()
            staging_folder.keep(name, f"{self._data.path}/{write_name}")
            self._publish(writes={write_name: self._folders_of(write_name)})

    def record(self, load: LoadTransaction) -> None:
        """Commit a metadata-only load."""
        if not self.has_load(load):
            self._publish(load)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders, for a retention job to delete while no other job runs."""
        self._require_table()
        writes_on_disk = {
            write_name: self._folders_of(write_name)
            for write_name in self._data.children()
        }
        return sorted(
            set(self._paths(writes_on_disk)) - set(self._paths(self._state["writes"]))
        )

    def _require_table(self) -> None:
        if not self.version:
            raise FileNotFoundError(f"There is no table at {self.path}")

    def _folder_names(self, days: Collection[Day]) -> set[str]:
        day_column = self._state["day_column"]
        return {
            f"{day_column}={day or _NULL_PARTITION}" if day_column else ""
            for day in days
        }

    def _folders_of(self, write_name: str) -> list[str]:
        day_column = self._state["day_column"]
        if not day_column:
            return [""]
        return [
            name
            for name in self._data.children(write_name)
            if name.startswith(f"{day_column}=")
        ]

    def _paths(self, writes: dict[str, list[str]]) -> list[str]:
        return [
            f"{self._data.path}/{write_name}/{folder}"
            for write_name in writes
            for folder in writes[write_name]
        ]

    def _scan(self, writes: dict[str, list[str]], with_file: bool = False) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths := self._paths(writes):
            reader = reader.option("basePath", self._data.path)
        file_expr = "named_struct('path', _metadata.file_path, 'size', _metadata.file_size) AS _file"
        return reader.parquet(*paths).select(
            *self.schema.names, *([expr(file_expr)] if with_file else [])
        )

    def _require_fit(self, df: DataFrame) -> None:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if mismatches := set(df.dtypes) ^ set(expected_types.items()):
            raise ValueError(
                f"Rows do not fit the table at {self.path}: {sorted(mismatches)}"
            )

    def _write(self, df: DataFrame, rebalance: bool = True) -> dict[str, list[str]]:
        self._require_fit(df)
        partition_cols = (
            [self._state["day_column"]] if self._state["day_column"] else []
        )
        if partition_cols and rebalance:
            # Unlike repartition, rebalance splits a skewed date partition across as many tasks as needed.
            df = df.hint("rebalance", *partition_cols)
        if self._state["sort_by"]:
            df = df.sortWithinPartitions(*partition_cols, *self._state["sort_by"])
        write_name = _generate_write_name()
        df.write.parquet(
            f"{self._data.path}/{write_name}", partitionBy=partition_cols or None
        )
        folders = self._folders_of(write_name)
        return {write_name: folders} if folders else {}

    def _publish(self, load: LoadTransaction | None = None, **changes) -> None:
        manifest = {**self._state, **changes, "version": self.version + 1}
        if load:
            manifest["loads"] = {**manifest["loads"], load.source: load.number}
            manifest["notes"] = {**self.notes, **load.notes}
        try:
            self._versions.create_text(
                _version_filename(manifest["version"]), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job changed the table at {self.path}; run this one again"
            ) from error
        self._state = manifest


def _generate_write_name() -> str:
    return f"_write={uuid.uuid4().hex}"


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _filter_writes(
    writes: dict[str, list[str]], predicate: Callable[[str], bool]
) -> dict[str, list[str]]:
    filtered_writes = {
        write_name: list(filter(predicate, folders))
        for write_name, folders in writes.items()
    }
    return {
        write_name: folders
        for write_name, folders in filtered_writes.items()
        if folders
    }


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return Table(spark, path).read()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``df``, and read it back."""
    table = Table(df.sparkSession, path).create(df.schema)
    table.replace(df)
    return table.read()
