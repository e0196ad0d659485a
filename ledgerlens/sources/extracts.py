"""Reading the six quarterly extracts and the boundary feature table.

An extract lives at `<source>/<name>.parquet` (a file or a folder of parts)
or `<source>/<name>.csv`. It is always read with its declared schema and
bound by column name, so a file's column order or a leading index column does
not matter. Cleaning (names, NaN) is a separate, lazy step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numeric import nan_to_null
from ledgerlens.functions.text import clean_name
from ledgerlens.schemas import BOUNDARY_TABLE, EXTRACT_NAMES, EXTRACT_SCHEMAS

# Names a writer may give an unnamed leading index column.
INDEX_COLUMNS = ("Unnamed: 0", "_c0", "")

# Texts that stand for a missing field in a CSV file, the ones pandas recognises.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def drop_index_column(df: DataFrame) -> DataFrame:
    """Removes an unnamed leading index column when the frame has one."""
    present = [c for c in df.columns if c in INDEX_COLUMNS]
    return df.drop(*present) if present else df


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns by name, cast to their declared types.

    A column the file lacks raises, as does a value that cannot be cast.
    """
    check_columns(df, schema)
    return df.select(*[_typed(f).alias(f.name) for f in schema.fields])


def check_columns(df: DataFrame, schema: T.StructType) -> None:
    """Raises when the frame lacks a column of the schema."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def _typed(field: T.StructField) -> Column:
    """Text as the field's type. A count may be written as `5.0`, but not as `5.5`."""
    text = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, T.IntegralType):
        return text.cast(field.dataType)
    number = text.cast("decimal(38,10)")
    fraction = F.raise_error(F.concat(F.lit(f"{field.name} is not a whole number: "), text))
    return F.when(number % 1 != 0, fraction.cast(field.dataType)).otherwise(number.cast(field.dataType))


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV read as text, then bound by name and typed.

    Quoted fields may hold commas, doubled quotes and line breaks, so a file is
    read by one task; large extracts should come as a folder of files.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
    raw = drop_index_column(raw)
    for c in raw.columns:
        raw = raw.withColumn(c, F.when(F.col(f"`{c}`").isin(*NULL_TOKENS), None).otherwise(F.col(f"`{c}`")))
    return bind_by_name(raw, schema)


def read_extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw extract, typed by its declared schema; fails when it is missing."""
    schema = EXTRACT_SCHEMAS[name]
    base = source.rstrip("/")
    try:
        # Parquet binds the declared schema by column name and reads a column
        # that the file lacks as null, so the file's own schema is checked first.
        check_columns(spark.read.parquet(f"{base}/{name}.parquet"), schema)
        return spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
    except AnalysisException as parquet_error:
        try:
            return read_csv_extract(spark, f"{base}/{name}.csv", schema)
        except AnalysisException:
            raise FileNotFoundError(f"extract {name!r} not found under {source}") from parquet_error


def read_stored_extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw extract with all columns and types that its files have; a CSV file has the declared ones."""
    declared = read_extract(spark, source, name)
    try:
        return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    except AnalysisException:
        return declared


def clean_extract(df: DataFrame) -> DataFrame:
    """The cleaned form of a raw extract: one output row per input row.

    states and district become their join keys (`clean_name`); NaN in double
    measures becomes null; trans_type and brand keep their spelling; the
    index column, if any, is dropped. Column order is kept.
    """
    df = drop_index_column(df)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in ("states", "district"):
            c = clean_name(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Extracts:
    """Lazy access to the six extracts under one source folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in EXTRACT_NAMES:
            raise KeyError(name)
        if name not in self._raw:
            self._raw[name] = read_extract(self.spark, self.source, name)
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        return clean_extract(self.raw(name))

    def all_raw(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in EXTRACT_NAMES}


def read_boundary_table(spark: SparkSession, source: str, name: str = "state_boundaries") -> DataFrame:
    """The stored boundary table: feature_no, source, feature (GeoJSON text)."""
    return spark.read.schema(BOUNDARY_TABLE).parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_boundary_documents(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """The features of the named GeoJSON documents: feature_no, source, feature.

    A document is one FeatureCollection, over any number of lines, or has a feature on each
    line. Features are numbered from 1 without gaps: documents in the binary order of their names, features in
    document order. One task reads a document, as its features can only be told apart from its start on.
    """
    documents = None
    for name in sorted(set(names), key=str.encode):
        try:
            text = spark.read.text(f"{folder.rstrip('/')}/{name}", wholetext=True)
        except AnalysisException as error:
            raise FileNotFoundError(f"no document {name!r} in {folder}") from error
        text = text.select(F.lit(name).alias("source"), F.col("_metadata.file_name").alias("_file"), "value")
        documents = text if documents is None else documents.unionByName(text)
    if documents is None:
        return spark.createDataFrame([], BOUNDARY_TABLE)
    whole = F.from_json("value", "type string, features array<string>")
    lines = F.filter(F.split("value", r"\r?\n"), lambda line: F.trim(line) != "")
    features = F.when(whole["type"] == "FeatureCollection", F.coalesce(whole["features"], F.array().cast("array<string>"))).otherwise(lines)
    listed = documents.select("source", "_file", features.alias("_features"))
    # One row for each document.
    before = Window.orderBy("source", "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = listed.select("source", "_file", F.size("_features").alias("_n")).select(
        "source", "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = listed.join(F.broadcast(starts), ["source", "_file"]).select("source", "_before", F.posexplode("_features").alias("_at", "feature"))
    return placed.select((F.col("_before") + F.col("_at") + 1).alias("feature_no"), "source", "feature")


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited GeoJSON: one feature per line, numbered in file order.

    Scales with the input: each file is split across tasks. The number is the
    line's position (file name, then byte offset), which is stable for a
    given set of files.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    with_pos = lines.select(
        F.input_file_name().alias("source"),
        F.col("value").alias("feature"),
    )
    return with_pos.withColumn("feature_no", F.monotonically_increasing_id()).select(
        "feature_no", "source", "feature")
