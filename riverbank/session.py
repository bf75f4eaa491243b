"""Session-level helpers: where checkpoints, stream state and scratch tables live.

Iterative jobs cut their lineage with reliable ``DataFrame.checkpoint()`` calls and
streaming jobs keep their offsets and state on disk.  Both must survive the loss of an
executor, so they go to the shared folder that the cluster names in
``spark.checkpoint.dir``.  The folder is read from the session; a local session with no
setting gets a private temporary folder, while a cluster session with no setting is an
error (a machine-local folder would not be visible to the other executors).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_AT_ONCE = 250_000  # short rows that one task sorts


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="riverbank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of the small, aggregated side of a join out evenly before the join.

    An aggregation by the join key leaves its result partitioned for the join, and Spark
    does not split a skewed partition of such a join.  Rows dealt out anew reach it by a
    plain shuffle on both sides, so a key that holds much of the large side is split.
    They are dealt by a hash and not into a given number of partitions, so that Spark merges
    the partitions of a small table: a loop of many rounds then takes few tasks, of each of
    which the driver keeps a record.
    """
    return df.repartition(F.xxhash64(*df.columns))


def parts_for(spark: SparkSession, rows: int) -> int:
    """How many partitions of a table of ``rows`` rows keep each one small enough to sort in memory."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_AT_ONCE))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame over it.

    The returned plan starts from the written data, so later rounds of an iterative job
    neither grow the plan nor recompute earlier rounds after an executor is lost.  The
    output partitioning of ``df`` is kept; joins on it stay shuffle-free where the other
    side has as many partitions (see :func:`fixed_partitions`).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def drop_checkpoint(df: DataFrame) -> None:
    """Delete what :func:`cut_lineage` wrote for ``df``, once nothing reads ``df`` any more."""
    written = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if written.isDefined():
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(written.get())
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """The session has the settings ``wanted`` inside the block, and its own again afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fixed_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Every shuffle that runs inside the block makes ``partitions`` partitions, none merged.

    Tables that are kept between the steps of a loop then stay partitioned alike.
    """
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, wanted):
        yield
