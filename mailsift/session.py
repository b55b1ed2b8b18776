"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the mail jobs are tuned for; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Raw messages are large; keep Arrow batches to the decoder moderate.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mailsift") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local session without it gets
    a fresh folder of its own, so tests and development runs need no setup.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailsift-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, data_dir: str | None = None, lasting: bool = False) -> str:
    """Folder for the stored tables of ``job`` under the shared checkpoint folder.

    With ``data_dir``, runs over different inputs keep separate folders. Each
    application has folders of its own, so it never replaces what another one
    stored; ``lasting`` folders are for streams, which go on where they ended.
    """
    parts = [checkpoint_root(spark), "tables", job]
    if not lasting:
        parts.append(spark.sparkContext.applicationId)
    if data_dir is not None:
        parts.append(hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12])
    return os.path.join(*parts)
