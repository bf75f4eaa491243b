-- Line 3 of every network snapshot, with at least ten integer counters.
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
net_counters AS (
    SELECT run_id, host_id, phase, interface,
           TRY_CAST(c[1] AS BIGINT) AS rx_bytes, TRY_CAST(c[9] AS BIGINT) AS tx_bytes,
           TRY_CAST(c[2] AS BIGINT) AS rx_packets, TRY_CAST(c[10] AS BIGINT) AS tx_packets
    FROM net_lines
    WHERE line_no = 3 AND len(c) >= 10
      AND len(list_filter(c[1:10], lambda x: regexp_full_match(x, '[0-9]+'))) = 10
),
net_deltas AS (
    SELECT b.run_id, b.host_id,
           abs(a.rx_bytes - b.rx_bytes) AS rx_bytes, abs(a.tx_bytes - b.tx_bytes) AS tx_bytes,
           abs(a.rx_packets - b.rx_packets) AS rx_packets, abs(a.tx_packets - b.tx_packets) AS tx_packets
    FROM net_counters b JOIN net_counters a
      ON a.run_id = b.run_id AND a.host_id = b.host_id AND b.phase = 'b' AND a.phase = 'a'
)
SELECT run_id, host_id, phase, interface, rx_bytes, tx_bytes, rx_packets, tx_packets FROM net_counters
