"""Session helpers: a sensible local session and the shared folder for intermediate data.

Everything iterative in this library (breadth-first search, connected components,
streaming state) cuts its lineage by writing to the shared folder that the cluster names
in ``spark.checkpoint.dir``. That setting is read from the session; only when it is unset
does :func:`shared_dir` pick a private folder of its own, and only for a local session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_FALLBACK_ROOT: dict[int, str] = {}

# Pairs of ids take few bytes when compressed, but some hundred in a join. So a task gets few MB of them, about a million pairs.
SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "knotwork", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when given; on a cluster that setting
    comes from the cluster's configuration instead.
    """
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    When neither is set, a local session gets a private folder, created once per context. On a
    cluster each executor would write to its own disk there, so this raises an error instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        key = id(sc)
        if key not in _FALLBACK_ROOT:
            _FALLBACK_ROOT[key] = tempfile.mkdtemp(prefix="knotwork-shared-")
            log.warning("spark.checkpoint.dir is unset; using local folder %s", _FALLBACK_ROOT[key])
        root = _FALLBACK_ROOT[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/knotwork/{job}/{uuid.uuid4().hex}"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside get more tasks of few MB each, instead of tasks that grow with the input. The session's settings return afterwards."""
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    try:
        for key, value in SMALL_TASKS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
