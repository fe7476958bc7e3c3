"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored instants are UTC; the local zone is always passed explicitly, so a
    session zone other than UTC would only shift day boundaries by accident.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting `fallback` only if none is set."""
    root = checkpoint_root(spark)
    if root is None:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder jobs write their intermediate tables to.

    On a cluster this must be the shared folder named by
    ``spark.checkpoint.dir``. Only a local session, whose executors all see
    the same disk, gets a fresh temporary folder when the setting is unset.
    """
    root = checkpoint_root(spark)
    if root is not None:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="run-"))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run.

    Tables a later step reads back (stores, exports, stream checkpoints) are
    written here, never to a machine-local folder on a cluster.
    """
    return f"{shared_root(spark).rstrip('/')}/meterflow/{name}-{uuid.uuid4().hex}"


def local_session(app: str = "meterflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df):
    """Write `df` to the checkpoint folder and read it from there from now on.

    For a result that several later branches of one plan read (a merged
    series feeding windows, day summaries and joins): it is computed once,
    and its lineage is cut, so a lost executor re-reads it instead of
    recomputing the merge.

    Nothing reads the shuffle files behind it any more, so they are removed at
    once. Else a job of many small steps would keep those of all its steps
    until the driver next collects its garbage.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # the setting holds for frames made under it; this one runs only once, so it never misses its files
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
