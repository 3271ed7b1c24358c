"""Helpers for Spark sessions, shared scratch space, checkpointing and caching."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("daybook").config(map=dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder on storage that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for one run's tables."""
    return f"{shared_folder(spark)}/daybook/{label}-{uuid.uuid4().hex}"


class ScratchDir:
    """A unique ``path`` on shared storage for a temporary table. The owner may release it once it has no readers."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._path = new_work_path(spark, label)

    @property
    def path(self) -> str:
        return self._path

    def release(self) -> None:
        """Delete the scratch directory and its contents."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages whose cost adaptive query execution cannot estimate from data size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputing results that are read more than once."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
