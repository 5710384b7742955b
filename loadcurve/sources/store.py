"""A folder of stored tables with atomic, versioned publishing.

Each table is a folder of immutable versions ``<root>/<table>/v=<n>``. A
version becomes visible when Spark's job commit writes its ``_SUCCESS``
marker, so readers never see a half-written table: a job stopped mid-write
leaves the previous version current. Dropping a table publishes an empty
tombstone version; no earlier data is deleted here (retention is left to the
operator of the storage).

A table cut into months writes only the months that change: its versions are lists
of month folders, most of them shared with the version before.

A table kept as changes holds what every run brought to it, written for many runs at
once. Its versions say up to which run they go, so each run has a version of its own
that costs no more than a line of text.

Works on any Hadoop-compatible file system (HDFS, cloud object stores, local
disk) through the session's Hadoop configuration. One writer per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"
DROPPED = "_DROPPED"
# Behind a version's folder name: the folder of rows appended to it.
ADDED = ".added"
VERSION_PREFIX = "v="
# In a version's folder: the list of the month folders that it consists of.
MONTHS = "_MONTHS"
NO_MONTH = "none"
# In a version's folder: the runs whose changes it consists of, and where they lie.
CHANGES = "_CHANGES"
# In the folder of a set: the table versions that belong together.
VERSIONS = "_VERSIONS"


class Months(NamedTuple):
    """A version cut into months: its schema, its greatest instant (microseconds), and the folders of each month."""

    schema: T.StructType
    mark: int | None
    parts: list[tuple[str, str]]


class Changes(NamedTuple):
    """A version kept as changes: of every instant, the rows of the latest run from ``first`` to ``last``.

    Runs are known by a number that grows in the order they are applied; ``first`` is the last one that
    replaced the table. ``mark`` is the greatest instant (microseconds).
    """

    schema: T.StructType
    mark: int | None
    first: int
    last: int
    parts: list[str]


class TableSet(NamedTuple):
    """Table versions that belong together: for each table its folder (None if absent) and those of its appends."""

    versions: dict[str, tuple[str | None, list[str]]]
    note: dict


class TableStore:
    """Stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._newest: dict[str, int] = {}
        # Looked up once: every name on the way to a class costs a call to the JVM.
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- file system -------------------------------------------------------
    def path_exists(self, path: str) -> bool:
        """Whether a file or folder exists on the store's file system."""
        return bool(self._files.exists(self._path(path)))

    def _touch(self, path: str) -> None:
        self._files.create(self._path(path), True).close()

    def _last_number(self, table: str) -> int:
        """The greatest version number in use, 0 without any; the folder is listed once, then only looked up."""
        if table not in self._newest:
            folder = self.table_dir(table)
            if not self.path_exists(folder):
                return 0
            names = [s.getPath().getName() for s in self._files.listStatus(self._path(folder)) if s.isDirectory()]
            numbers = [int(n[len(VERSION_PREFIX) :]) for n in names if n.startswith(VERSION_PREFIX) and not n.endswith(ADDED)]
            self._newest[table] = max(numbers, default=0)
        while self.path_exists(self.version_dir(table, self._newest[table] + 1)):
            self._newest[table] += 1
        return self._newest[table]

    def _write_json(self, path: str, value: object) -> None:
        stream = self._files.create(self._path(path), False)
        stream.write(bytearray(json.dumps(value).encode()))
        stream.close()

    def _read_json(self, path: str):
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    # -- layout ------------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_dir(self, table: str, number: int) -> str:
        return f"{self.table_dir(table)}/{VERSION_PREFIX}{number:010d}"

    def _next_version(self, table: str) -> str:
        return self.version_dir(table, self._last_number(table) + 1)

    def current_version(self, table: str) -> str | None:
        """Folder of the newest committed version, or None if absent or dropped."""
        for number in range(self._last_number(table), 0, -1):
            path = self.version_dir(table, number)
            if self.path_exists(f"{path}/{SUCCESS}"):
                return None if self.path_exists(f"{path}/{DROPPED}") else path
        return None

    # -- API ---------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version, or None when the table is absent or dropped."""
        path = self.current_version(table)
        return None if path is None else self.read_version(path, schema)

    def read_version(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of a version's folder."""
        return self._read_version(path, self._additions(path), schema)

    def _read_version(self, path: str, additions: list[str], schema: T.StructType | None) -> DataFrame:
        if months := self._months(path):
            return self.read_months(months._replace(schema=schema or months.schema))
        if changes := self.version_changes(path):
            return self.read_changes(changes)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path, *additions)

    def publish_set(self, name: str, tables: Collection[str], note: dict | None = None) -> None:
        """Record the current versions of ``tables`` as belonging together, with a ``note`` that JSON can hold.

        The set shows as a whole or not at all. Later loads write new versions, so those who
        read the tables through the set keep seeing the same rows until the next set.
        """
        versions = {}
        for table in tables:
            path = self.current_version(table)
            added = self._additions(path) if path else []
            versions[table] = (path and path.removeprefix(self.root), added)
        path = self._next_version(name)
        self._write_json(f"{path}/{VERSIONS}", {"versions": versions, "note": note or {}})
        self._touch(f"{path}/{SUCCESS}")

    def latest_set(self, name: str) -> TableSet | None:
        """The newest set called ``name``; None before the first."""
        path = self.current_version(name)
        return path and TableSet(**self._read_json(f"{path}/{VERSIONS}"))

    def read_from(self, tables: TableSet, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """A table as it was when the set was published; None if it was absent."""
        path, added = tables.versions[table]
        return None if path is None else self._read_version(f"{self.root}{path}", added, schema)

    def _additions(self, version: str) -> list[str]:
        """Folders of the appends to a version that were committed as a whole."""
        folder = self._path(f"{version}{ADDED}")
        if not self._files.exists(folder):
            return []
        found = [str(status.getPath()) for status in self._files.listStatus(folder)]
        return sorted(path for path in found if self.path_exists(f"{path}/{SUCCESS}"))

    def _months(self, version: str) -> Months | None:
        if not self.path_exists(f"{version}/{MONTHS}"):
            return None
        saved = self._read_json(f"{version}/{MONTHS}")
        return Months(T.StructType.fromJson(saved["schema"]), saved["mark"], [tuple(p) for p in saved["parts"]])

    def months(self, table: str) -> Months | None:
        """The current version's list of months; None if the table is absent or not cut into months."""
        path = self.current_version(table)
        return path and self._months(path)

    def read_months(self, months: Months, only: Collection[str] | None = None) -> DataFrame:
        """The rows of all months, or of ``only`` those named; no other folder is read."""
        paths = [f"{self.root}/{path}" for month, path in months.parts if only is None or month in only]
        return self.spark.read.schema(months.schema).parquet(*paths) if paths else self.spark.createDataFrame([], months.schema)

    def publish_months(self, table: str, df: DataFrame, replaced: Collection[str] | None = None, column: str = "timestamp") -> str:
        """Publish a version with the rows of ``df`` in place of the months ``replaced`` (all by default).

        Months look like '2024-01'; rows without an instant are in the month 'none'. Months
        of ``df`` that are not replaced get its rows added. The folders of all other months
        are taken over as they are. The version shows once its list is written, so a stop
        before that leaves the table as it was.
        """
        before = self.months(table)
        kept = [p for p in before.parts if p[0] not in replaced] if before and replaced is not None else []
        folder = f"months/{table}/{uuid.uuid4().hex}"
        target = f"{self.root}/{folder}"
        month = F.coalesce(F.date_format(column, "yyyy-MM"), F.lit(NO_MONTH))
        df.withColumn("_month", month).hint("rebalance", "_month").write.partitionBy("_month").parquet(target)
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(target)) if status.isDirectory()]
        new = Months(df.schema, None, [(name.removeprefix("_month="), f"{folder}/{name}") for name in sorted(names)])
        marks = [self.read_months(new).agg(F.unix_micros(F.max(column))).head()[0], before.mark if kept else None]
        mark = max((m for m in marks if m is not None), default=None)
        return self.publish_list(table, Months(df.schema, mark, kept + new.parts))

    def publish_list(self, table: str, content: Months | Changes) -> str:
        """Publish a version that consists of rows written before; it shows once its list is complete."""
        path = self._next_version(table)
        name = MONTHS if isinstance(content, Months) else CHANGES
        self._write_json(f"{path}/{name}", content._asdict() | {"schema": content.schema.jsonValue()})
        self._touch(f"{path}/{SUCCESS}")
        return path

    def version_changes(self, version: str) -> Changes | None:
        """The runs of a version's folder; None if it is not kept as changes."""
        if not self.path_exists(f"{version}/{CHANGES}"):
            return None
        saved = self._read_json(f"{version}/{CHANGES}")
        return Changes(**saved | {"schema": T.StructType.fromJson(saved["schema"])})

    def changes(self, table: str) -> Changes | None:
        """The current version's runs; None if the table is absent or not kept as changes."""
        path = self.current_version(table)
        return path and self.version_changes(path)

    def write_changes(self, table: str, df: DataFrame) -> str:
        """Write rows with the number of their run (``_run``) for later versions; returns their folder."""
        folder = f"changes/{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def read_change_rows(self, schema: T.StructType, parts: Collection[str]) -> DataFrame:
        """All rows in the folders of changes, with the number of their run (``_run``)."""
        logged = T.StructType([T.StructField("_run", T.LongType()), *schema.fields])
        paths = [f"{self.root}/{part}" for part in parts]
        return self.spark.read.schema(logged).parquet(*paths) if paths else self.spark.createDataFrame([], logged)

    def read_changes(self, changes: Changes, column: str = "timestamp") -> DataFrame:
        """The table as its last run left it."""
        rows = self.read_change_rows(changes.schema, changes.parts).where(F.col("_run").between(changes.first, changes.last))
        newest = F.max("_run").over(Window.partitionBy(column))
        keyed = rows.where(F.col(column).isNotNull()).withColumn("_newest", newest).where(F.col("_run") == F.col("_newest"))
        # Only a run that replaces the table brings rows without an instant.
        return keyed.drop("_newest").unionByName(rows.where(F.col(column).isNull())).select(*changes.schema.fieldNames())

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        df = self.read(table, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def publish(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version; it becomes current when the write commits.

        An empty frame still writes a version with the declared schema. With
        ``partition_by`` the rows are first rebalanced on those columns, so
        each task writes few partition folders (no tasks x partitions small
        files) while adaptive execution splits a large partition over
        several tasks.
        """
        path = self._next_version(table)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, table: str, df: DataFrame) -> str:
        """Add rows to the current version of an append-only table (a new version if absent).

        Every append writes a folder of its own, which readers see only once
        Spark has committed the whole job: a stopped append adds nothing. Only
        the appended rows are written, whatever the table size.
        """
        path = self.current_version(table)
        if path is None:
            return self.publish(table, df)
        df.write.parquet(f"{path}{ADDED}/{uuid.uuid4().hex}")
        return path

    def drop(self, table: str) -> None:
        """Make the table absent by publishing a tombstone version."""
        if not self._last_number(table):
            return
        path = self._next_version(table)
        self._touch(f"{path}/{DROPPED}")
        self._touch(f"{path}/{SUCCESS}")

    def snapshot_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite the CSV snapshot folder ``<root>/snapshots/<name>``.

        One header line, no index column, instants written in UTC as
        ``yyyy-MM-dd HH:mm:ss+00:00``, NULL as an empty field, text with its
        surrounding spaces kept.
        """
        path = f"{self.root}/snapshots/{name}"
        write_csv_snapshot(df, path)
        return path


# Stands for quoted empty text while a snapshot is parsed.
EMPTY_TEXT = "\x01"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Overwrite a header CSV snapshot of ``df`` at ``path`` (UTC instants)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot back with its declared schema, so values round-trip exactly.

    An empty field is NULL and a quoted empty field is empty text; quoted text
    may hold quotes and line breaks.
    """
    read = (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("emptyValue", EMPTY_TEXT)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return read.select(*(
        F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in read.columns
    ))
