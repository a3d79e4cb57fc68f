"""Session helpers: a configured SparkSession and the shared output folder.

Jobs that must leave tables behind write them under a folder derived from the
cluster's ``spark.checkpoint.dir`` (or ``tracksmith.output.dir`` when set), so
that written tables and lineage cuts live on storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "tracksmith.output.dir"
SHIPPED_KEY = "tracksmith.package.shipped"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tracksmith",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; timestamps are read in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (per-request log states) grows with the data;
        # RocksDB keeps it on local disk instead of executor memory.
        .config(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
        # Checkpoints of finished rounds are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (a single
    machine, as in tests), a fresh folder of this run is used instead; on a
    cluster a missing setting is an error, since a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "no shared checkpoint folder: set spark.checkpoint.dir before running jobs"
            )
        path = sc.getCheckpointDir()
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tables"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage.

    Used between rounds of iterative algorithms, so that a lost executor
    recomputes from the last checkpoint rather than from the first round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Operators that run Python on executors (grouped pandas functions) pickle
    references to this package's functions.  When the package is not
    installed on the cluster, a zip of it is built once on the driver and
    handed to ``addPyFile``, which distributes it with the job.
    """
    if spark.conf.get(SHIPPED_KEY, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tracksmith-pkg-"), "tracksmith.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_KEY, "true")
