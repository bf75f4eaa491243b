"""Fleet I/O report queries over ``disk_snapshots`` and ``net_snapshots``.

Both tables hold ``(snapshot_path, line_no, line)`` for every snapshot file of every run
and host; :func:`riverbank.sources.snapshots.read_snapshot_files` builds the same table
from a ``statistics/`` folder of raw dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbank.operators import telemetry as tm
from riverbank.sources.files import read_table


def _disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "disk_snapshots")


def _net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "net_snapshots")


def disk_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vda1 counter line of every disk snapshot."""
    return tm.disk_counters(_disk(spark, tables_dir)).select(
        "run_id", "host_id", "phase", "device", "sectors_read", "ms_reading", "sectors_written", "ms_writing"
    )


def disk_host_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before-to-after vda1 deltas per run and host."""
    return tm.snapshot_disk_deltas(_disk(spark, tables_dir))


def disk_io_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy disk report's per-run figures (time fields reported as sectors)."""
    return tm.disk_averages(disk_host_deltas(spark, tables_dir), legacy=True)


def disk_sector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run floored mean of sectors read and written."""
    return tm.disk_averages(disk_host_deltas(spark, tables_dir), legacy=False)


def net_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first interface's counters of every network snapshot."""
    return tm.net_counters(_net(spark, tables_dir)).select(
        "run_id", "host_id", "phase", "interface", "rx_bytes", "tx_bytes", "rx_packets", "tx_packets"
    )


def net_host_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before-to-after deltas of the first interface per run and host."""
    return tm.snapshot_net_deltas(_net(spark, tables_dir))


def net_io_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy network report's per-run figures (last host's delta over the host count)."""
    return tm.net_averages(net_host_deltas(spark, tables_dir), legacy=True)


def net_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run true floored means of the network deltas."""
    return tm.net_averages(net_host_deltas(spark, tables_dir), legacy=False)


def io_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy statistics report: its disk and network figures per run, side by side."""
    return tm.io_report(disk_io_report(spark, tables_dir), net_io_report(spark, tables_dir))


def disk_device_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector deltas per run, host and block device."""
    return tm.disk_device_deltas(_disk(spark, tables_dir))


def net_interface_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte and packet deltas per run, host and interface."""
    return tm.net_interface_deltas(_net(spark, tables_dir))


def disk_device_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block devices whose sector counters went down between phases, per run and host."""
    return tm.disk_device_resets(_disk(spark, tables_dir))


def net_interface_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interfaces whose byte or packet counters went down between phases, per run and host."""
    return tm.net_interface_resets(_net(spark, tables_dir))


def counter_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts left out of the reports for a missing snapshot or line."""
    return tm.counter_snapshot_gaps(_disk(spark, tables_dir), _net(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept hosts whose tracked counters went down between phases."""
    return tm.counter_resets(_disk(spark, tables_dir), _net(spark, tables_dir))


def io_load_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and counter, how evenly disk and network load was spread over the hosts, and the busiest one."""
    disk = tm.load_balance(tm.snapshot_disk_deltas(_disk(spark, tables_dir)), ["sectors_read", "sectors_written"])
    return disk.union(tm.load_balance(tm.snapshot_net_deltas(_net(spark, tables_dir)), ["rx_bytes", "tx_bytes"]))
