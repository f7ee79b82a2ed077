"""Session set-up and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive UTC timestamps and adaptive execution
# with skew handling. Archive rows carry whole ZIP files; input splits are
# sized by bytes (spark.sql.files.maxPartitionBytes), which also bounds the
# bytes in one Arrow batch into the archive walker.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Runtime settings the jobs apply unless the session already overrides them.
# Line parsing fuses into very large generated methods; above 8,000 bytes of
# bytecode the JVM does not JIT-compile a method, so such a stage runs far
# faster as non-fused code. Spark's own default limit is 65535.
# A micro-batch of a file stream looks up each of its files; by default every
# file is a task of its own, which costs far more than the look-up.
JOB_TUNING = {
    "spark.sql.codegen.hugeMethodLimit": ("65535", "8000"),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": ("10000", "64"),
}


def build_session(master: str | None = None, app_name: str = "deedflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the job defaults plus ``conf``.

    Keys in ``conf`` use underscores for dots, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    tune_session(session)
    return session


def tune_session(spark: SparkSession) -> None:
    """Apply JOB_TUNING where the session still has Spark's default value."""
    for key, (spark_default, preferred) in JOB_TUNING.items():
        if spark.conf.get(key, spark_default) == spark_default:
            spark.conf.set(key, preferred)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh folder under
    the system temp directory is taken and registered; on a cluster an
    unset folder is an error, because machine-local paths are not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="deedflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/deedflow/{purpose}-{uuid.uuid4().hex[:12]}"
