"""Structured Streaming jobs over arriving extract files.

Extract files land under the source folder (`<name>.parquet` as one file,
or a folder of parts). Each job reads them as a file stream with the
declared schema, keeps its progress in a checkpoint folder, and publishes a
table that equals what one batch run over all rows would give - whatever the
batch sizes, and across stops and restarts:

* national quarterly totals, as a stateful streaming aggregation whose
  complete result replaces the published table each batch;
* the current district-quarter table, upserted per batch: rows of the years a
  batch touches are merged with it, keeping the latest version of each key,
  and only those years are written anew and published in one step.

Progress is kept in the same store as the table it describes, so a new store
starts from the first file.

No watermark is set, so no row is ever dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.restatements import upsert_latest
from ledgerlens.plans.tables import table_store
from ledgerlens.schemas import BUSINESS_KEYS, EXTRACT_SCHEMAS
from ledgerlens.session import source_store
from ledgerlens.sources.extracts import clean_extract


def extract_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The raw extract as a file stream; files are taken oldest first."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{source.rstrip('/')}/{name}.parquet*")


def stream_checkpoint(spark: SparkSession, source: str, job: str, store: str | None = None) -> str:
    """Progress folder of one stream job, beside the table that the job keeps."""
    return f"{source_store(spark, source, store)}/_streams/{job}"


def _run(query_writer, available_now: bool):
    if available_now:
        query = query_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return query_writer.start()


NATIONAL_SCHEMA = "year int, quarter int, total_transactions bigint, total_amount double"


def stream_national_quarterly(spark: SparkSession, source: str, store: str | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              checkpoint: str | None = None) -> DataFrame:
    """National transactions and amount per year and quarter, kept current from a stream.

    Every row counts, repeats and restated versions included, whenever it
    arrives. With `available_now` the call processes what has arrived and
    returns the published table; otherwise it starts the query and returns
    the table as it stands.
    """
    tables = table_store(spark, source, store)
    tables.create_if_absent("stream_national_quarterly", _schema(spark, NATIONAL_SCHEMA))
    rows = clean_extract(extract_stream(spark, source, "aggregated_transaction", max_files_per_trigger))
    totals = rows.groupBy("year", "quarter").agg(
        F.sum("trans_counts").alias("total_transactions"), F.sum("amount").alias("total_amount"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete result of each batch replaces the table atomically, so
        # replaying a batch after a failure publishes the same content.
        tables.replace(batch, "stream_national_quarterly")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint or stream_checkpoint(spark, source, "national_quarterly",
                                                                            store)))
    _run(writer, available_now)
    return tables.read("stream_national_quarterly").orderBy("year", "quarter")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def stream_latest_district_quarters(spark: SparkSession, source: str, store: str | None = None,
                                    max_files_per_trigger: int | None = None, available_now: bool = True,
                                    checkpoint: str | None = None) -> DataFrame:
    """The current district-quarter table, upserted from map_transaction as a stream.

    One row per cleaned (states, district, year, quarter) holding the
    version with the greatest extracted_at; late restatements replace older
    versions whenever they arrive.
    """
    tables = table_store(spark, source, store)
    name = "stream_current_map_transaction"
    tables.create_if_absent(name, EXTRACT_SCHEMAS["map_transaction"])
    rows = clean_extract(extract_stream(spark, source, "map_transaction", max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for its years, then for its rows
        upsert_latest(tables, name, batch, BUSINESS_KEYS["map_transaction"])
        batch.unpersist()

    writer = (rows.writeStream.outputMode("append").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint or stream_checkpoint(spark, source, "latest_district_quarters",
                                                                            store)))
    _run(writer, available_now)
    return tables.read(name)
