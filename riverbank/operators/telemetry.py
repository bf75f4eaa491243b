"""Fleet I/O reports from before/after kernel counter snapshots.

Every report is a table operator over *all* snapshots of all runs and hosts at once, so
one distributed scan and a couple of small aggregations cover a fleet of any size.

* A disk snapshot's device line is its lowest-numbered line for the target device
  (files sometimes hold the dump twice; the first copy wins).
* A network snapshot's interface line is line 3, whatever the interface is called.
* A host is kept only when both phases have their line; a delta is ``|after - before|``,
  so a counter reset still gives a positive figure (:func:`counter_resets` lists them).
* Means are floored integer means, computed exactly over 128-bit decimals.

Disk tokens are 0-based (token 2 is the device): in the kernel's layout sectors read and
written are tokens 5 and 9, time spent reading and writing tokens 6 and 10.  The legacy
disk report (``legacy=True``) reports tokens 6 and 10 under the name of sectors, and the
legacy network report (:func:`net_averages` with ``legacy=True``) divides the delta of the
host with the largest id by the host count instead of averaging; both are kept so their
figures can be reproduced and compared with the true ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.sources.snapshots import disk_lines, disk_token, net_counter, net_lines

DISK_FIELDS = {"sectors_read": 5, "ms_reading": 6, "sectors_written": 9, "ms_writing": 10}
NET_FIELDS = {"rx_bytes": 1, "rx_packets": 2, "tx_bytes": 9, "tx_packets": 10}
BEFORE, AFTER = "b", "a"


def _first_line_per_snapshot(lines: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per snapshot key, the values of its lowest-numbered line (partial aggregation)."""
    first = F.min_by(F.struct(*values), F.col("line_no"))
    return lines.groupBy(*keys).agg(first.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _first_lines_by_phase(lines: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per key, each field from the lowest-numbered line of each phase, for keys with both.

    One hash aggregation: ``min_by(field, line_no of that phase)`` keeps fixed-width
    buffers, so the before and after values of every field are picked in a single pass
    with map-side combining.  Columns are ``<field>_b`` and ``<field>_a``.
    """
    aggs = []
    for phase in (BEFORE, AFTER):
        order = F.when(F.col("phase") == phase, F.col("line_no"))
        aggs += [F.min_by(F.col(f), order).alias(f"{f}_{phase}") for f in fields]
        aggs.append(F.min(order).alias(f"_first_{phase}"))
    both = F.col(f"_first_{BEFORE}").isNotNull() & F.col(f"_first_{AFTER}").isNotNull()
    return lines.groupBy(*keys).agg(*aggs).where(both)


def _device_lines(snapshots: DataFrame, device: str) -> DataFrame:
    lines = disk_lines(snapshots).where(F.col("device") == F.lit(device))
    return lines.select(
        "run_id", "host_id", "phase", "line_no", "device", *[disk_token(i).alias(n) for n, i in DISK_FIELDS.items()]
    )


def _target_net_lines(snapshots: DataFrame, interface: str | None = None, complete: bool = False) -> DataFrame:
    """Target lines: line 3, or the named interface's lines; with ``complete``, only those with ten integer counters."""
    lines = net_lines(snapshots)
    if interface is None:
        lines = lines.where(F.col("line_no") == 3)
    else:
        lines = lines.where((F.col("line_no") >= 3) & (F.col("interface") == F.lit(interface)))
    if complete:
        first_ten = F.slice(F.col("counters"), 1, 10)
        lines = lines.where((F.size("counters") >= 10) & F.forall(first_ten, lambda c: c.rlike("^[0-9]+$")))
    return lines.select(
        "run_id", "host_id", "phase", "line_no", "interface", *[net_counter(i).alias(n) for n, i in NET_FIELDS.items()]
    )


def disk_counters(snapshots: DataFrame, device: str = "vda1") -> DataFrame:
    """One row per disk snapshot holding ``device``: keys and the four tracked counters."""
    return _first_line_per_snapshot(
        _device_lines(snapshots, device),
        ["run_id", "host_id", "phase"],
        ["device", "sectors_read", "ms_reading", "sectors_written", "ms_writing"],
    )


def net_counters(snapshots: DataFrame, interface: str | None = None) -> DataFrame:
    """One row per network snapshot with at least ten integer counters on its target line.

    The target line is line 3, whatever interface it names (the first one listed), or
    with ``interface`` the lowest-numbered line of that interface.
    """
    return _first_line_per_snapshot(
        _target_net_lines(snapshots, interface, complete=True),
        ["run_id", "host_id", "phase"],
        ["interface", "rx_bytes", "tx_bytes", "rx_packets", "tx_packets"],
    ).where(F.col("rx_bytes").isNotNull() & F.col("tx_bytes").isNotNull())


def _phase_pairs(counters: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Before and after values side by side per key, for keys with both phases."""
    before = F.col("phase") == BEFORE
    after = F.col("phase") == AFTER
    aggs = []
    for f in fields:
        aggs.append(F.max(F.when(before, F.col(f))).alias(f"{f}_b"))
        aggs.append(F.max(F.when(after, F.col(f))).alias(f"{f}_a"))
    aggs += [F.max(before.cast("int")).alias("_has_b"), F.max(after.cast("int")).alias("_has_a")]
    return counters.groupBy(*keys).agg(*aggs).where((F.col("_has_b") == 1) & (F.col("_has_a") == 1))


def _abs_delta(field: str) -> Column:
    return F.abs(F.col(f"{field}_a") - F.col(f"{field}_b"))


def host_deltas(counters: DataFrame, fields: list[str]) -> DataFrame:
    """``run_id, host_id`` and ``|after - before|`` of each field, for hosts with both phases."""
    pairs = _phase_pairs(counters, ["run_id", "host_id"], fields)
    return pairs.select("run_id", "host_id", *[_abs_delta(f).alias(f) for f in fields])


def disk_deltas(counters: DataFrame) -> DataFrame:
    """Disk deltas per kept host: sectors and milliseconds read and written."""
    return host_deltas(counters, ["sectors_read", "sectors_written", "ms_reading", "ms_writing"])


def net_deltas(counters: DataFrame) -> DataFrame:
    """Network deltas per kept host: bytes and packets received and sent."""
    return host_deltas(counters, ["rx_bytes", "tx_bytes", "rx_packets", "tx_packets"])


def snapshot_disk_deltas(snapshots: DataFrame, device: str = "vda1") -> DataFrame:
    """Disk deltas per kept host straight from the snapshots, in one aggregation per host."""
    fields = ["sectors_read", "sectors_written", "ms_reading", "ms_writing"]
    pairs = _first_lines_by_phase(_device_lines(snapshots, device), ["run_id", "host_id"], fields)
    return pairs.select("run_id", "host_id", *[_abs_delta(f).alias(f) for f in fields])


def snapshot_net_deltas(snapshots: DataFrame, interface: str | None = None) -> DataFrame:
    """Network deltas per kept host straight from the snapshots, in one aggregation per host.

    A host is kept if both phases have the target line; a counter missing from it gives a null delta.
    """
    fields = ["rx_bytes", "tx_bytes", "rx_packets", "tx_packets"]
    pairs = _first_lines_by_phase(_target_net_lines(snapshots, interface), ["run_id", "host_id"], fields)
    return pairs.select("run_id", "host_id", *[_abs_delta(f).alias(f) for f in fields])


def _floored_mean(c: str) -> Column:
    return _floored_share(F.sum(F.col(c).cast("decimal(38,0)")))


def _floored_share(total: Column) -> Column:
    """``total`` over the number of rows; whole-number division, as a rounded quotient may reach the next one."""
    return F.call_function("div", total, F.count(F.lit(1)).cast("decimal(38,0)")).cast("bigint")


def disk_averages(deltas: DataFrame, legacy: bool = False) -> DataFrame:
    """Per run: kept hosts and the floored mean of sectors read and written.

    ``legacy=True`` averages the time fields (tokens 6 and 10), which the legacy report
    gives under the name of sectors.
    """
    read, written = ("ms_reading", "ms_writing") if legacy else ("sectors_read", "sectors_written")
    return deltas.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("hosts"),
        _floored_mean(read).alias("avg_sectors_read"),
        _floored_mean(written).alias("avg_sectors_written"),
    )


def net_averages(deltas: DataFrame, legacy: bool = False) -> DataFrame:
    """Per run: kept hosts and the floored mean of the four network deltas.

    ``legacy=True`` reproduces the legacy arithmetic: the delta of the kept host with the
    largest id, floor-divided by the number of kept hosts.
    """
    fields = ["rx_bytes", "tx_bytes", "rx_packets", "tx_packets"]
    if legacy:
        last = lambda f: F.max_by(F.col(f), F.col("host_id")).cast("decimal(38,0)")
        aggs = [_floored_share(last(f)).alias(f"avg_{f}") for f in fields]
    else:
        aggs = [_floored_mean(f).alias(f"avg_{f}") for f in fields]
    return deltas.groupBy("run_id").agg(F.count(F.lit(1)).alias("hosts"), *aggs)


def load_balance(deltas: DataFrame, counters: list[str]) -> DataFrame:
    """How evenly each counter's load was spread over a run's hosts.

    ``deltas`` has ``run_id, host_id`` and the counters; a host whose counter is null doesn't
    count for it.  Returns ``run_id, counter, hosts, mean_load, max_load, busiest_host, skew``;
    the smallest id is the busiest host among equals, and ``skew`` (the highest load over the
    mean) is null where there was no load.
    """
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("load")) for c in counters]))
    loads = deltas.select("run_id", "host_id", each).where(F.col("load").isNotNull())
    top = F.max(F.struct("load", (-F.col("host_id")).alias("back"))).alias("top")
    total = F.sum(F.col("load").cast("decimal(38,0)")).cast("double")
    found = loads.groupBy("run_id", "counter").agg(F.count(F.lit(1)).alias("hosts"), (total / F.count(F.lit(1))).alias("mean_load"), top)
    skew = F.when(F.col("mean_load") != 0, F.col("top.load") / F.col("mean_load"))
    return found.select(
        "run_id", "counter", "hosts", "mean_load", F.col("top.load").alias("max_load"), (-F.col("top.back")).alias("busiest_host"), skew.alias("skew")
    )


def io_report(disk_report: DataFrame, net_report: DataFrame) -> DataFrame:
    """Disk and network figures of every run side by side (a run may lack one kind)."""
    disk = disk_report.select(
        "run_id", F.col("hosts").alias("disk_hosts"), "avg_sectors_read", "avg_sectors_written"
    )
    net = net_report.select(
        "run_id",
        F.col("hosts").alias("net_hosts"),
        "avg_rx_bytes",
        "avg_tx_bytes",
        "avg_rx_packets",
        "avg_tx_packets",
    )
    return disk.join(net, "run_id", "full")


def _all_device_lines(snapshots: DataFrame) -> DataFrame:
    lines = disk_lines(snapshots).where(F.col("device").isNotNull() & (F.col("device") != ""))
    return lines.select(
        "run_id",
        "host_id",
        "phase",
        "device",
        "line_no",
        disk_token(5).alias("sectors_read"),
        disk_token(9).alias("sectors_written"),
    )


def _all_interface_lines(snapshots: DataFrame) -> DataFrame:
    lines = net_lines(snapshots).where(F.col("line_no") >= 3)
    return lines.select(
        "run_id", "host_id", "phase", "interface", "line_no", *[net_counter(i).alias(n) for n, i in NET_FIELDS.items()]
    )


def disk_device_deltas(snapshots: DataFrame) -> DataFrame:
    """Per run, host and block device with a line in both phases: sector deltas."""
    pairs = _first_lines_by_phase(
        _all_device_lines(snapshots), ["run_id", "host_id", "device"], ["sectors_read", "sectors_written"]
    )
    return pairs.select(
        "run_id", "host_id", "device", _abs_delta("sectors_read").alias("sectors_read"),
        _abs_delta("sectors_written").alias("sectors_written"),
    )


def net_interface_deltas(snapshots: DataFrame) -> DataFrame:
    """Per run, host and interface (lines 3 and on) with a line in both phases: deltas."""
    fields = ["rx_bytes", "tx_bytes", "rx_packets", "tx_packets"]
    pairs = _first_lines_by_phase(_all_interface_lines(snapshots), ["run_id", "host_id", "interface"], fields)
    return pairs.select("run_id", "host_id", "interface", *[_abs_delta(f).alias(f) for f in fields])


def _went_down(fields: list[str]) -> Column:
    """Names of the fields whose after value is smaller than their before value, in order."""
    flagged = F.array(*[F.when(F.col(f"{f}_a") < F.col(f"{f}_b"), F.lit(f)) for f in fields])
    return F.filter(flagged, lambda name: name.isNotNull())


def _resets(pairs: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    return pairs.select(*keys, _went_down(fields).alias("counters")).where(F.size("counters") > 0)


def disk_device_resets(snapshots: DataFrame) -> DataFrame:
    """Every block device whose sector counters went down between phases.

    ``run_id, host_id, device, counters``: one row per run, host and device with a line in
    both phases and at least one counter smaller after than before; ``counters`` names
    them.  The absolute deltas of :func:`disk_device_deltas` hide such resets.
    """
    fields = ["sectors_read", "sectors_written"]
    keys = ["run_id", "host_id", "device"]
    return _resets(_first_lines_by_phase(_all_device_lines(snapshots), keys, fields), keys, fields)


def net_interface_resets(snapshots: DataFrame) -> DataFrame:
    """Every network interface whose byte or packet counters went down between phases.

    ``run_id, host_id, interface, counters``, as :func:`disk_device_resets` for the
    interfaces on lines 3 and on, not only the first one listed.
    """
    fields = ["rx_bytes", "tx_bytes", "rx_packets", "tx_packets"]
    keys = ["run_id", "host_id", "interface"]
    return _resets(_first_lines_by_phase(_all_interface_lines(snapshots), keys, fields), keys, fields)


def _phase_presence(usable: DataFrame, hosts: DataFrame, kind: str) -> DataFrame:
    flags = usable.groupBy("run_id", "host_id").agg(
        F.max((F.col("phase") == BEFORE).cast("int")).alias("b"),
        F.max((F.col("phase") == AFTER).cast("int")).alias("a"),
    )
    return (
        hosts.join(flags, ["run_id", "host_id"], "left")
        .select(
            F.lit(kind).alias("kind"),
            "run_id",
            "host_id",
            (F.coalesce(F.col("b"), F.lit(0)) == 1).alias("has_before"),
            (F.coalesce(F.col("a"), F.lit(0)) == 1).alias("has_after"),
        )
        .where(~(F.col("has_before") & F.col("has_after")))
    )


def counter_snapshot_gaps(disk_snapshots: DataFrame, net_snapshots: DataFrame, device: str = "vda1") -> DataFrame:
    """Hosts the reports leave out: ``kind, run_id, host_id, has_before, has_after``.

    A disk snapshot is usable when it has a ``device`` line, a network snapshot when it
    has a line 3.
    """
    d_lines = disk_lines(disk_snapshots)
    d_hosts = d_lines.select("run_id", "host_id").distinct()
    d_usable = d_lines.where(F.col("device") == F.lit(device)).select("run_id", "host_id", "phase")
    n_lines = net_lines(net_snapshots)
    n_hosts = n_lines.select("run_id", "host_id").distinct()
    n_usable = n_lines.where(F.col("line_no") == 3).select("run_id", "host_id", "phase")
    return _phase_presence(d_usable, d_hosts, "disk").unionByName(_phase_presence(n_usable, n_hosts, "net"))


def counter_resets(disk_snapshots: DataFrame, net_snapshots: DataFrame, device: str = "vda1") -> DataFrame:
    """Kept hosts with a tracked counter smaller after than before: ``kind, run_id, host_id``."""
    d_fields = list(DISK_FIELDS)
    d_pairs = _first_lines_by_phase(_device_lines(disk_snapshots, device), ["run_id", "host_id"], d_fields)
    n_lines = net_lines(net_snapshots).where(F.col("line_no") == 3)
    n_lines = n_lines.select(
        "run_id", "host_id", "phase", "line_no", *[net_counter(i).alias(n) for n, i in NET_FIELDS.items()]
    )
    n_fields = list(NET_FIELDS)
    n_pairs = _first_lines_by_phase(n_lines, ["run_id", "host_id"], n_fields)

    def went_down(fields: list[str]) -> Column:
        cond = F.lit(False)
        for f in fields:
            cond = cond | F.coalesce(F.col(f"{f}_a") < F.col(f"{f}_b"), F.lit(False))
        return cond

    return (
        d_pairs.where(went_down(d_fields))
        .select(F.lit("disk").alias("kind"), "run_id", "host_id")
        .unionByName(n_pairs.where(went_down(n_fields)).select(F.lit("net").alias("kind"), "run_id", "host_id"))
    )
