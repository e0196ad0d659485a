"""Stored tables with atomic publishing.

A table is a folder `<root>/<name>/`. Its data lies in folders
`data/version=<version>/`, which are written once and never changed. A marker per
published version, `published/<version>/`, lists the folders that make up the table.
A writer first writes its data, then publishes a marker; readers take the newest
one. So readers never see a half-written table, a stopped writer leaves only data
that no marker names, and a rerun simply publishes a newer version. An append or a
change of some partitions lists the unchanged folders again and rewrites none of them.

One writer at a time may publish to a table. Older versions stay on storage for
readers that are still scanning them; their removal is a retention task outside
these jobs.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "version string, schema string, parts array<string>, note string"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Published(NamedTuple):
    """What the newest marker of a table says."""

    version: str
    schema: T.StructType
    parts: list[str]
    note: str | None


class TableStore:
    """Named parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> Published | None:
        """The newest published version of a table, or None when there is none.

        Only the names of the markers are listed, and only the newest one is read.
        """
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self._table(name)}/published")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        for version in sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True):
            if files.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{version}/_SUCCESS")):
                row = self.spark.read.schema(MARKER).json(f"{self._table(name)}/published/{version}").first()
                schema = T.StructType.fromJson(json.loads(row["schema"]))
                return Published(version, schema, list(row["parts"]), row["note"])
        return None

    def current_version(self, name: str) -> str | None:
        """The name of the newest published version, or None when there is none."""
        now = self.current(name)
        return None if now is None else now.version

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest published version; raises when the table was never published."""
        now = self.current(name)
        if now is None:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self.read_parts(name, now.schema, now.parts)

    def read_parts(self, name: str, schema: T.StructType, parts: Sequence[str]) -> DataFrame:
        """The rows of some data folders of a table."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        data = f"{self._table(name)}/data"
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        df = self.spark.read.schema(stored).option("basePath", data).parquet(*[f"{data}/{p}" for p in parts])
        return df.select(*schema.fieldNames())

    def new_version(self) -> str:
        """A version id that sorts after every earlier one."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, df: DataFrame, name: str, version: str,
                      partition_by: Sequence[str] = ()) -> None:
        """Writes the data of a version; readers cannot see it until published."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self._table(name)}/data/version={version}")

    def publish(self, name: str, version: str, schema: T.StructType, parts: Sequence[str],
                note: str | None = None) -> None:
        """Makes a version of these data folders the current one, in one small commit."""
        marker = self.spark.createDataFrame([(version, schema.json(), list(parts), note)], MARKER)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self._table(name)}/published/{version}")

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replaces the table's content with `df` atomically; returns the new table."""
        version = self.new_version()
        self.write_version(df, name, version, partition_by)
        self.publish(name, version, df.schema, [f"version={version}"])
        return self.read(name)

    def append(self, df: DataFrame, name: str, note: str | None = None) -> None:
        """Adds the rows of `df` and sets the table's note, both in one commit."""
        now = self.current(name)
        version = self.new_version()
        self.write_version(df, name, version)
        self.publish(name, version, df.schema, [*(now.parts if now else []), f"version={version}"], note)

    def replace_partitions(self, df: DataFrame, name: str, column: str, kept: Sequence[str], note: str | None = None) -> None:
        """Publishes the partitions of `df` together with the data folders in `kept`, and sets the table's note."""
        version = self.new_version()
        self.write_version(df, name, version, [column])
        # One row per partition: bounded by the values of the partition column.
        values = [row[0] for row in self.read_parts(name, df.schema, [f"version={version}"])
                  .select(column).distinct().collect()]
        fresh = [f"version={version}/{partition_folder(column, v)}" for v in values]
        self.publish(name, version, df.schema, [*kept, *fresh], note)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Publishes an empty table with the declared schema when none exists."""
        if not self.exists(name):
            self.publish(name, self.new_version(), schema, [])


def partition_folder(column: str, value: object) -> str:
    """The folder name of one partition; null has a name of its own."""
    return f"{column}={NULL_PARTITION if value is None else value}"
