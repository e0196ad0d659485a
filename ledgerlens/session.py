"""Spark session settings the jobs are designed for, and shared storage paths."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of
# small sides, partition coalescing, skew-join splitting) and UTC time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

STORE_CONF = "spark.ledgerlens.store"


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def _checkpoint_folder(spark: SparkSession) -> str | None:
    """The folder that was named for checkpoints. Spark puts each session's own folder below it."""
    own = spark.sparkContext.getCheckpointDir()
    return _conf(spark, "spark.checkpoint.dir") or (own.rsplit("/", 1)[0] if own else None)


def store_root(spark: SparkSession) -> str:
    """Root folder of the stored tables: `spark.ledgerlens.store`, else one below the warehouse.

    On several machines the warehouse that Spark takes by default is a folder of one of them. The tables
    then lie below the folder for checkpoints, which all machines share, and a cluster that names none raises.
    """
    root = _conf(spark, STORE_CONF)
    if not root:
        shared = _conf(spark, "spark.sql.warehouse.dir").rstrip("/")
        unset = shared.removeprefix("file:").replace("//", "/") == f"{os.getcwd()}/spark-warehouse"
        if unset and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            shared = _checkpoint_folder(spark)
            if not shared:
                raise ValueError(f"set {STORE_CONF} to a folder that all machines share")
        root = f"{shared.rstrip('/')}/ledgerlens"
    return root.rstrip("/")


def source_store(spark: SparkSession, source: str, store: str | None = None) -> str:
    """The store folder for tables derived from one source folder.

    Tables and stream progress of different sources never mix: each source
    gets its own subfolder, named by a digest of its path.
    """
    root = (store or store_root(spark)).rstrip("/")
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    tail = source.rstrip("/").rsplit("/", 1)[-1] or "source"
    return f"{root}/{tail}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes reliable checkpoints go to the shared checkpoint folder.

    Uses spark.checkpoint.dir when the session names one; otherwise a
    `_checkpoints` folder under the store root, which lives on the same shared
    storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _conf(spark, "spark.checkpoint.dir") or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return root
