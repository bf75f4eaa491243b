-- Exact distinct mentioned users per sliding window (the approximate query must be within 5%).
WITH split_lines AS (
    SELECT file_no, line, string_split(line, ',') AS f
    FROM interaction_lines
),
parsed AS (
    SELECT file_no,
           line,
           len(f) AS n_fields,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS userA,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS userB,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS ts,
           NULLIF(f[4], '') AS type
    FROM split_lines
),
windows AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS w0, userB FROM parsed
    WHERE type = 'MT' AND ts IS NOT NULL AND userB IS NOT NULL
)
SELECT window_start, count(DISTINCT userB) AS n_users
FROM (SELECT w0 AS window_start, userB FROM windows
      UNION ALL
      SELECT w0 - INTERVAL 30 MINUTE, userB FROM windows)
GROUP BY window_start
