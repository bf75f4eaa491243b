-- Each user's actions, cut where more than 30 minutes pass without one.
WITH fields AS (SELECT string_split(line, ',') AS f FROM interaction_lines),
actions AS (
    SELECT TRY_CAST(f[1] AS INTEGER) AS userA, TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') AS ts
    FROM fields
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
marked AS (
    SELECT userA, ts,
           COALESCE(ts - LAG(ts) OVER (PARTITION BY userA ORDER BY ts) > INTERVAL 30 MINUTE, TRUE)::INT AS starts
    FROM actions WHERE userA IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT userA, ts, SUM(starts) OVER (PARTITION BY userA ORDER BY ts) AS n FROM marked
)
SELECT userA, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_actions
FROM numbered GROUP BY userA, n
