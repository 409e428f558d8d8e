"""Stored tables: a warehouse of parquet folders under one root path.

A table is a folder ``<root>/<name>`` with one sub-folder per version. Replacing
the whole table writes a new version beside the old one; readers take the newest
version whose write was finished, so a stop in the middle of a write leaves the
old table in place, and a frame may read the table that it replaces. Appends and
replaced partitions go into the current version. The layout of a version (its
columns, partitions and buckets) is kept beside it and grows with the table.

With a ``database``, every table can also be read as ``database.name``. The name
moves to the new version when a table is replaced, while queries that began
before go on with the files of the old one.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import fit_to_schema, merge_schemas

FINISHED = "_SUCCESS"
DROPPED = "_DROPPED"
# Tables that a job loads or lands at the same time.
TABLES_AT_ONCE = 5


def _folder(spark: SparkSession, path: str):
    """Hadoop file system and path object of a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a write to the folder has finished."""
    fs, _ = _folder(spark, path)
    return bool(fs.exists(_folder(spark, f"{path}/{FINISHED}")[1]))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds anything that readers see."""
    fs, folder = _folder(spark, path)
    return bool(fs.exists(folder)) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(folder))


def mark(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file; False when it was there before."""
    fs, marker = _folder(spark, path)
    if fs.exists(marker):
        return False
    fs.create(marker, True).close()
    return True


@dataclass(frozen=True)
class Layout:
    """Columns of a stored table and how its rows are dealt to folders and files."""

    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 0

    @staticmethod
    def of(df: DataFrame, partition_by: list[str] | None, bucket_by: str | None = None,
           buckets: int = 0) -> Layout:
        """The layout of a new table; partition columns come last, as readers give them."""
        last = [c.lower() for c in partition_by or []]
        fields = sorted(df.schema, key=lambda f: last.index(f.name.lower()) if f.name.lower() in last else -1)
        return Layout(T.StructType([T.StructField(f.name, f.dataType) for f in fields]),
                      tuple(partition_by or ()), bucket_by, buckets)

    def grown(self, df: DataFrame) -> Layout:
        """The layout after rows of ``df`` are added."""
        merged = merge_schemas(self.schema, df.schema)
        last = [c.lower() for c in self.partition_by]
        fields = sorted(merged, key=lambda f: last.index(f.name.lower()) if f.name.lower() in last else -1)
        return Layout(T.StructType(fields), self.partition_by, self.bucket_by, self.buckets)

    def to_json(self) -> str:
        return json.dumps({"schema": self.schema.jsonValue(), "partition_by": self.partition_by,
                           "bucket_by": self.bucket_by, "buckets": self.buckets})

    @staticmethod
    def from_json(text: str) -> Layout:
        held = json.loads(text)
        return Layout(T.StructType.fromJson(held["schema"]), tuple(held["partition_by"]),
                      held["bucket_by"], held["buckets"])

    def ddl(self) -> str:
        """Columns, partitions and buckets as a ``CREATE TABLE`` statement has them."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in self.partition_by)})" if self.partition_by else ""
        dealt = (f" CLUSTERED BY (`{self.bucket_by}`) SORTED BY (`{self.bucket_by}`) INTO {self.buckets} BUCKETS"
                 if self.bucket_by else "")
        return f"({columns}) USING parquet{parts}{dealt}"


class Warehouse:
    """Parquet tables under ``root`` (a path every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_{database}'")
        # Loads that run at the same time share the logs; a folder takes one append at a time.
        self._appending: defaultdict[str, Lock] = defaultdict(Lock)

    def _files(self, name: str) -> list[str]:
        """Names in a table's folder, in order."""
        fs, folder = _folder(self.spark, f"{self.root}/{name}")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def _versions(self, name: str) -> list[int]:
        """Numbers of all versions, finished or not, oldest first."""
        return sorted(int(n[1:]) for n in self._files(name) if n[:1] == "v" and n[1:].isdigit())

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _current(self, name: str) -> str | None:
        """Folder of the newest finished version."""
        for version in reversed(self._versions(name)):
            path = self._version_path(name, version)
            if is_written(self.spark, path):
                return path
            fs, dropped = _folder(self.spark, f"{path}/{DROPPED}")
            if fs.exists(dropped):
                return None
        return None

    def _next(self, name: str) -> str:
        return self._version_path(name, max(self._versions(name), default=0) + 1)

    # -- layouts -------------------------------------------------------------

    def _layouts(self, path: str) -> list[str]:
        """Files with the layouts that a version has had, oldest first."""
        table, version = path.rsplit("/", 1)
        return [f"{table}/{n}" for n in self._files(table.rsplit("/", 1)[1]) if n.startswith(f"layout-{version}-")]

    def _layout(self, path: str) -> Layout | None:
        """The layout of a version, None if it was written without one."""
        if not (files := self._layouts(path)):
            return None
        fs, file = _folder(self.spark, files[-1])
        stream = fs.open(file)
        try:
            return Layout.from_json(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _keep_layout(self, path: str, layout: Layout) -> None:
        """Write a layout beside its version; readers see it when it is complete."""
        table, version = path.rsplit("/", 1)
        final = f"{table}/layout-{version}-{len(self._layouts(path)):06d}.json"
        fs, part = _folder(self.spark, f"{final}.part")
        stream = fs.create(part, True)
        stream.write(bytearray(layout.to_json().encode()))
        stream.close()
        fs.rename(part, _folder(self.spark, final)[1])

    def _grow(self, path: str, df: DataFrame) -> Layout:
        """The layout of a version that is about to take rows of ``df``."""
        held = self._layout(path) or Layout.of(self.spark.read.parquet(path), None)
        grown = held.grown(df)
        if grown != held:
            self._keep_layout(path, grown)
        return grown

    # -- reading -------------------------------------------------------------

    def exists(self, name: str) -> bool:
        """True when the table has a finished version."""
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table with all columns that it ever gained."""
        path = self._current(name)
        if path is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        layout = self._layout(path)
        reader = self.spark.read if layout is None else self.spark.read.schema(layout.schema)
        return reader.parquet(path)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def full_name(self, name: str) -> str:
        """The name to read a table by in SQL."""
        if not self.database:
            raise ValueError("the warehouse has no database")
        return f"`{self.database}`.`{name}`"

    # -- writing -------------------------------------------------------------

    @staticmethod
    def _writer(df: DataFrame, partition_by: list[str] | tuple[str, ...] | None, gather: bool = True):
        """Rows of a partition meet before the write, in few files of even size.

        The hint lets adaptive execution split a large partition over tasks.
        """
        if partition_by and not gather:
            return df.write.partitionBy(*partition_by)
        if partition_by:
            return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        return df.write

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                  bucket_by: str | None = None, buckets: int = 64, gather: bool = True) -> None:
        """Replace the whole table with ``df``, which may read the table.

        Without ``gather`` every task writes its rows itself, which suits few partitions.
        Tables that are bucketed by the same column into as many buckets are joined on it
        without a shuffle. That is a property of names, so it takes a database.
        """
        path = self._next(name)
        layout = Layout.of(df, partition_by, bucket_by, buckets if bucket_by else 0)
        if bucket_by:
            written = self.full_name(f"{name}__{path.rsplit('/', 1)[1]}")
            (self._writer(df, partition_by).bucketBy(buckets, bucket_by).sortBy(bucket_by)
             .option("partitionOverwriteMode", "static").option("path", path)
             .format("parquet").saveAsTable(written))
            self.spark.sql(f"DROP TABLE {written}")
        else:
            self._writer(df, partition_by, gather).parquet(path)
        self._keep_layout(path, layout)
        self._move_name(name)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions that ``df`` has rows for; ``df`` must not read them."""
        current = self._current(name)
        if current is None:
            self.overwrite(name, df, partition_by)
            return
        self._grow(current, df)
        (self._writer(df, partition_by).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(current))
        self._move_name(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               bucket_by: str | None = None, buckets: int = 64) -> None:
        """Add rows. New columns are NULL in the rows before, and integers are widened as needed.

        Buckets are those of the first write.
        """
        with self._appending[name]:
            current = self._current(name)
            if current is None:
                self.overwrite(name, df, partition_by, bucket_by, buckets)
                return
            layout = self._grow(current, df)
            self._move_name(name)
            if layout.bucket_by:
                fit_to_schema(df, layout.schema).write.insertInto(self.full_name(name))
            else:
                self._writer(df, partition_by).mode("append").parquet(current)
                self._move_name(name)

    def truncate(self, name: str) -> None:
        """Leave the table without rows, but with its columns, partitions and buckets."""
        layout = self._layout(self._current(name)) or Layout.of(self.read(name), None)
        self.overwrite(name, self.spark.createDataFrame([], layout.schema), list(layout.partition_by),
                       layout.bucket_by, layout.buckets)

    def drop(self, name: str) -> None:
        """Forget the table and its name. Its files stay until they are cleared out."""
        fs, marker = _folder(self.spark, f"{self._next(name)}/{DROPPED}")
        fs.create(marker, True).close()
        if self.database:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")

    def _move_name(self, name: str) -> None:
        """Let the table's name, if there is a database, show what is stored now."""
        if not self.database:
            return
        table, path = self.full_name(name), self._current(name)
        ddl = (self._layout(path) or Layout.of(self.spark.read.parquet(path), None)).ddl()
        held = (self.spark.sql(f"SHOW TBLPROPERTIES {table} ('layout')").first()["value"]
                if self.spark.catalog.tableExists(table) else None)
        if held == ddl:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            # Columns or buckets are others than before, so the name starts anew; files are not touched.
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            quoted = ddl.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {table} {ddl} LOCATION '{path}' TBLPROPERTIES ('layout' = '{quoted}')")
        self.spark.catalog.refreshTable(table)

    def publish(self) -> None:
        """Name all tables that were stored without the database."""
        fs, root = _folder(self.spark, self.root)
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("_") and self.exists(name):
                self._move_name(name)
