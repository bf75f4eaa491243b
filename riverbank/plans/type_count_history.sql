-- What every file adds to each window's type count, and the count after it.
WITH fields AS (SELECT file_no, string_split(line, ',') AS f FROM interaction_lines),
timed AS (
    SELECT file_no, NULLIF(f[4], '') AS type,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS ts
    FROM fields
),
added AS (
    SELECT file_no, time_bucket(INTERVAL 30 MINUTE, ts) - back AS window_start, type, COUNT(*) AS added
    FROM timed, (VALUES (INTERVAL 0 MINUTE), (INTERVAL 30 MINUTE)) b(back)
    WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT file_no, window_start, type, added,
       SUM(added) OVER (PARTITION BY window_start, type ORDER BY file_no)::BIGINT AS count
FROM added
