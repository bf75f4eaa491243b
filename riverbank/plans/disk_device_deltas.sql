-- Sector deltas per run, host and device, each device's first line per snapshot.
WITH disk_lines AS (
    SELECT CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 1) AS BIGINT) AS run_id,
           CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 2) AS BIGINT) AS host_id,
           regexp_extract(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$', 3) AS phase,
           line_no,
           regexp_split_to_array(trim(line, ' '), ' +') AS t
    FROM disk_snapshots
    WHERE regexp_matches(snapshot_path, 'Part([0-9]+)/diskstats/diskstats([0-9]+)([a-z])\.txt$')
),
firsts AS (
    SELECT run_id, host_id, phase, t[3] AS device, TRY_CAST(t[6] AS BIGINT) AS sr, TRY_CAST(t[10] AS BIGINT) AS sw
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, host_id, phase, t[3] ORDER BY line_no) AS rn
          FROM disk_lines WHERE t[3] IS NOT NULL AND t[3] <> '')
    WHERE rn = 1
)
SELECT b.run_id, b.host_id, b.device, abs(a.sr - b.sr) AS sectors_read, abs(a.sw - b.sw) AS sectors_written
FROM firsts b JOIN firsts a
  ON a.run_id = b.run_id AND a.host_id = b.host_id AND a.device = b.device AND b.phase = 'b' AND a.phase = 'a'
