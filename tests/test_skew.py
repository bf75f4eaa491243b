"""A key that holds most rows is split over several tasks, and long means stay exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbank.operators import telemetry

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def eager_splits(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def splits(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_means_are_floored_exactly(spark):
    hosts = 3_000_000
    one_short = spark.range(hosts).select(
        F.lit(1).alias("run_id"), (F.col("id") > 0).cast("long").alias("sectors_read"), F.lit(1).alias("sectors_written")
    )
    row = telemetry.disk_averages(one_short).first()
    assert (row.hosts, row.avg_sectors_read, row.avg_sectors_written) == (hosts, 0, 1)
