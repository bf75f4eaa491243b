-- Each valid action once, with its number of deliveries and the first file that has it.
WITH fields AS (SELECT file_no, string_split(line, ',') AS f FROM interaction_lines),
parsed AS (
    SELECT file_no, len(f) AS n, f[4] AS type,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS userA,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS userB,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS ts
    FROM fields
)
SELECT ts::DATE AS event_date, userA, userB, ts, type, COUNT(*) AS deliveries, MIN(file_no) AS first_file_no
FROM parsed
WHERE n = 4 AND userA IS NOT NULL AND userB IS NOT NULL AND ts IS NOT NULL AND type <> ''
GROUP BY ALL
