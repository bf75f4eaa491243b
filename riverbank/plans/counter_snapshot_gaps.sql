-- Hosts lacking a usable before or after snapshot, per kind.
WITH disk_lines AS (
    SELECT CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 1) AS BIGINT) AS run_id,
           CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 2) AS BIGINT) AS host_id,
           regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 3) AS phase,
           line_no,
           regexp_split_to_array(trim(line, ' '), ' +') AS t
    FROM disk_snapshots
    WHERE regexp_matches(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$')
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
disk_hosts AS (
    SELECT run_id, host_id,
           bool_or(phase = 'b' AND t[3] = 'vda1') AS has_before,
           bool_or(phase = 'a' AND t[3] = 'vda1') AS has_after
    FROM disk_lines GROUP BY run_id, host_id
),
net_hosts AS (
    SELECT run_id, host_id,
           bool_or(phase = 'b' AND line_no = 3) AS has_before,
           bool_or(phase = 'a' AND line_no = 3) AS has_after
    FROM net_lines GROUP BY run_id, host_id
)
SELECT 'disk' AS kind, run_id, host_id, has_before, has_after FROM disk_hosts WHERE NOT (has_before AND has_after)
UNION ALL
SELECT 'net', run_id, host_id, has_before, has_after FROM net_hosts WHERE NOT (has_before AND has_after)
