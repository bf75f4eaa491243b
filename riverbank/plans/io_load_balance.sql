-- How evenly four counters' load was spread over the hosts of each run.
WITH disk_lines AS (
    SELECT CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 1) AS BIGINT) AS run_id,
           CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 2) AS BIGINT) AS host_id,
           regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 3) AS phase,
           line_no,
           regexp_split_to_array(trim(line, ' '), ' +') AS t
    FROM disk_snapshots
    WHERE regexp_matches(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$')
),
disk_counters AS (
    SELECT run_id, host_id, phase, t[3] AS device,
           TRY_CAST(t[6] AS BIGINT) AS sectors_read, TRY_CAST(t[7] AS BIGINT) AS ms_reading,
           TRY_CAST(t[10] AS BIGINT) AS sectors_written, TRY_CAST(t[11] AS BIGINT) AS ms_writing
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, host_id, phase ORDER BY line_no) AS rn
          FROM disk_lines WHERE t[3] = 'vda1')
    WHERE rn = 1
),
disk_deltas AS (
    SELECT b.run_id, b.host_id,
           abs(a.sectors_read - b.sectors_read) AS sectors_read,
           abs(a.sectors_written - b.sectors_written) AS sectors_written,
           abs(a.ms_reading - b.ms_reading) AS ms_reading,
           abs(a.ms_writing - b.ms_writing) AS ms_writing
    FROM disk_counters b JOIN disk_counters a
      ON a.run_id = b.run_id AND a.host_id = b.host_id AND b.phase = 'b' AND a.phase = 'a'
),
net_lines AS (
    SELECT CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$', 1) AS BIGINT) AS run_id,
           CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$', 2) AS BIGINT) AS host_id,
           regexp_extract(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$', 3) AS phase,
           line_no,
           trim(CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) ELSE line END, ' ') AS interface,
           regexp_split_to_array(trim(CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE '' END, ' '), ' +') AS c
    FROM net_snapshots
    WHERE regexp_matches(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$')
),
net_counters AS (
    SELECT run_id, host_id, phase, interface,
           TRY_CAST(c[1] AS BIGINT) AS rx_bytes, TRY_CAST(c[9] AS BIGINT) AS tx_bytes,
           TRY_CAST(c[2] AS BIGINT) AS rx_packets, TRY_CAST(c[10] AS BIGINT) AS tx_packets
    FROM net_lines
    WHERE line_no = 3
),
net_deltas AS (
    SELECT b.run_id, b.host_id,
           abs(a.rx_bytes - b.rx_bytes) AS rx_bytes, abs(a.tx_bytes - b.tx_bytes) AS tx_bytes,
           abs(a.rx_packets - b.rx_packets) AS rx_packets, abs(a.tx_packets - b.tx_packets) AS tx_packets
    FROM net_counters b JOIN net_counters a
      ON a.run_id = b.run_id AND a.host_id = b.host_id AND b.phase = 'b' AND a.phase = 'a'
),
loads AS (
    SELECT run_id, host_id, 'sectors_read' AS counter, sectors_read AS load FROM disk_deltas
    UNION ALL SELECT run_id, host_id, 'sectors_written', sectors_written FROM disk_deltas
    UNION ALL SELECT run_id, host_id, 'rx_bytes', rx_bytes FROM net_deltas
    UNION ALL SELECT run_id, host_id, 'tx_bytes', tx_bytes FROM net_deltas
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, counter ORDER BY load DESC, host_id) AS place FROM loads WHERE load IS NOT NULL
)
SELECT run_id, counter, count(*) AS hosts, sum(load)::DOUBLE / count(*) AS mean_load, max(load) AS max_load,
       max(host_id) FILTER (place = 1) AS busiest_host,
       CASE WHEN sum(load) <> 0 THEN max(load) / (sum(load)::DOUBLE / count(*)) END AS skew
FROM ranked GROUP BY run_id, counter
