-- Lines before the end of the latest window that was closed when their file arrived.
WITH timed AS (
    SELECT file_no, line, string_split(line, ',')[3] AS t FROM interaction_lines
),
parsed AS (
    SELECT file_no, line,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM timed
),
files AS (SELECT file_no, MAX(ts) AS latest FROM parsed GROUP BY file_no),
clock AS (
    SELECT file_no, EPOCH(MAX(latest) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT AS stream_time
    FROM files
)
SELECT file_no, line, ts AS event_time, stream_time - EPOCH(ts)::BIGINT AS behind_seconds
FROM parsed JOIN clock USING (file_no)
WHERE EPOCH(ts)::BIGINT < (stream_time - 21600) // 1800 * 1800
