"""Session helpers: a local session for development and the shared work folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_local_dirs: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "kerbside") -> SparkSession:
    """A local session tuned for development and tests (UI off, AQE on, UTC clock)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep restartable state and staged output there. When the setting is absent and the
    session runs in local mode, one fresh folder under the system temp dir is registered for
    the application instead; on a cluster an absent setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if path:
        return path
    app = sc.applicationId
    if app not in _local_dirs:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        _local_dirs[app] = tempfile.mkdtemp(prefix="kerbside-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_local_dirs[app])
    return _local_dirs[app]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{qualified(spark, shared_dir(spark)).rstrip('/')}/kerbside/{name}-{uuid.uuid4().hex[:12]}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system; one without a scheme lies on the session's default one."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(place).toString()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back (eager), which cuts its
    lineage and keeps later steps from recomputing it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
