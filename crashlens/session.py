"""Session helpers: a tuned session builder and the shared work folder.

Jobs that persist state (streams, checkpoints, report folders) write under the
folder the cluster names in ``spark.checkpoint.dir``. When that is unset the
warehouse folder is used, which on a cluster is shared storage as well.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from: adaptive execution (partition coalescing
# and skew-join splitting at runtime) and a UTC session clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crashlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_one_machine = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        if not on_one_machine and root.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a directory already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """Stable folder for ``job`` over the given inputs, so a rerun resumes it.

    The library version is part of the name, so state written by a release
    with a different plan is never resumed.
    """
    from crashlens import __version__

    digest = hashlib.sha1("|".join((__version__, *identity)).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/crashlens/{job}/{digest}"


def spread_for_iterations(df: DataFrame) -> DataFrame:
    """``df`` dealt out to all cores, for algorithms that scan it many times.

    Adaptive execution packs small results into few partitions, which is right
    for one pass but leaves cores idle in every later one.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
