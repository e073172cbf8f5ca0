"""Session settings the jobs rely on, and a builder for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results.  Timestamps in the reports
# carry no zone and are documented as UTC.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Exchange-rate objects may repeat a currency; the last value wins when a
    # map is rebuilt from its entries.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings that matter for speed at scale: adaptive execution re-plans joins
# and shuffle partition counts at runtime and splits skewed join partitions.
PERFORMANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins hash the smaller side where each part of it is known to fit into memory,
    # instead of sorting the wide payment rows, which spill.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128MB",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in {**PERFORMANCE_SETTINGS, **REQUIRED_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app_name: str = "cardscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session sized for ``cores`` threads, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**PERFORMANCE_SETTINGS, **REQUIRED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps read it instead of computing it again.

    The files outlive lost executors.  Spark removes them with the last use of the
    result if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared folder and read again.

    Smaller on disk than a checkpoint, and joins know its size.  The shuffle files
    behind it are deleted at once, as only the table is read from then on.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/step-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it.  The setting
    must be present; sessions without it should set it to shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
