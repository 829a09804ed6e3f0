"""Session helpers: the checkpoint folder and a local session for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in `spark.checkpoint.dir`.

    Raises when it is unset: lineage cuts and job state must live in a
    folder every executor can reach, never on one machine's local disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return value.rstrip("/")


def local_session(app: str = "shelfline", cores: int = 8, checkpoint: str | None = None) -> SparkSession:
    """A local session sized for tests; sets a checkpoint folder only if none is set."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and checkpoint:
        spark.conf.set("spark.checkpoint.dir", checkpoint)
    cp = spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        spark.sparkContext.setCheckpointDir(cp)
    return spark
