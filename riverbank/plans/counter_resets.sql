-- Kept hosts with a tracked counter smaller after than before.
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
n3 AS (
    SELECT run_id, host_id, phase,
           TRY_CAST(c[1] AS BIGINT) AS c1, TRY_CAST(c[2] AS BIGINT) AS c2,
           TRY_CAST(c[9] AS BIGINT) AS c9, TRY_CAST(c[10] AS BIGINT) AS c10
    FROM net_lines WHERE line_no = 3
)
SELECT 'disk' AS kind, b.run_id, b.host_id
FROM disk_counters b JOIN disk_counters a
  ON a.run_id = b.run_id AND a.host_id = b.host_id AND b.phase = 'b' AND a.phase = 'a'
WHERE coalesce(a.sectors_read < b.sectors_read, false) OR coalesce(a.ms_reading < b.ms_reading, false)
   OR coalesce(a.sectors_written < b.sectors_written, false) OR coalesce(a.ms_writing < b.ms_writing, false)
UNION ALL
SELECT 'net', b.run_id, b.host_id
FROM n3 b JOIN n3 a ON a.run_id = b.run_id AND a.host_id = b.host_id AND b.phase = 'b' AND a.phase = 'a'
WHERE coalesce(a.c1 < b.c1, false) OR coalesce(a.c2 < b.c2, false)
   OR coalesce(a.c9 < b.c9, false) OR coalesce(a.c10 < b.c10, false)
