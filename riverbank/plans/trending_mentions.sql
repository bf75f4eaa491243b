-- The ten most mentioned users of each 60-minute window sliding every 30 minutes.
WITH fields AS (SELECT string_split(line, ',') AS f FROM interaction_lines),
mentions AS (
    SELECT CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS userB,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS ts
    FROM fields WHERE f[4] = 'MT'
),
starts AS (
    SELECT userB, time_bucket(INTERVAL 30 MINUTE, ts) - back AS window_start
    FROM mentions, (VALUES (INTERVAL 0 MINUTE), (INTERVAL 30 MINUTE)) b(back)
    WHERE userB IS NOT NULL AND ts IS NOT NULL
),
counts AS (SELECT window_start, userB, COUNT(*) AS count FROM starts GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY count DESC, userB)::INTEGER AS place FROM counts)
SELECT window_start, place, userB, count FROM ranked WHERE place <= 10
