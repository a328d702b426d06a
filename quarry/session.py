"""Session helpers: a configured local session and durable job folders.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(a shared file system or object store).  Only in local mode, where the
setting is often unset, do we create a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "quarry", driver_memory: str = "8g") -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, UTC, AQE on.

    In local mode the driver JVM runs every task, so its heap is the memory
    of the whole "cluster"; wide PCA also decomposes its covariance there.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh scratch folder is created
    and registered as the checkpoint folder; on a cluster an unset folder is
    an error, because a machine-local path would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared root."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
