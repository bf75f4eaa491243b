-- Byte and packet deltas per run, host and interface (lines 3 and on), first line per snapshot.
WITH net_lines AS (
    SELECT CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$', 1) AS BIGINT) AS run_id,
           CAST(regexp_extract(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$', 2) AS BIGINT) AS host_id,
           regexp_extract(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$', 3) AS phase,
           line_no,
           trim(CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) ELSE line END, ' ') AS interface,
           regexp_split_to_array(trim(CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE '' END, ' '), ' +') AS c
    FROM net_snapshots
    WHERE regexp_matches(snapshot_path, 'Part([0-9]+)/dev_stats/dev_stats([0-9]+)([a-z])\.txt$')
),
firsts AS (
    SELECT run_id, host_id, phase, interface,
           TRY_CAST(c[1] AS BIGINT) AS rxb, TRY_CAST(c[9] AS BIGINT) AS txb,
           TRY_CAST(c[2] AS BIGINT) AS rxp, TRY_CAST(c[10] AS BIGINT) AS txp
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, host_id, phase, interface ORDER BY line_no) AS rn
          FROM net_lines WHERE line_no >= 3)
    WHERE rn = 1
)
SELECT b.run_id, b.host_id, b.interface,
       abs(a.rxb - b.rxb) AS rx_bytes, abs(a.txb - b.txb) AS tx_bytes,
       abs(a.rxp - b.rxp) AS rx_packets, abs(a.txp - b.txp) AS tx_packets
FROM firsts b JOIN firsts a
  ON a.run_id = b.run_id AND a.host_id = b.host_id AND a.interface = b.interface AND b.phase = 'b' AND a.phase = 'a'
