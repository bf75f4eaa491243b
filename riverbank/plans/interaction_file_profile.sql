-- Per feed file: lines, rejected lines, exact 'MT' lines, earliest and latest parsed time.
WITH split_lines AS (
    SELECT file_no, line, string_split(line, ',') AS f
    FROM interaction_lines
),
parsed AS (
    SELECT file_no,
           len(f) AS n_fields,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS userA,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS userB,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS ts,
           NULLIF(f[4], '') AS type
    FROM split_lines
)
SELECT file_no,
       count(*) AS n_lines,
       count(*) FILTER (WHERE n_fields <> 4 OR userA IS NULL OR userB IS NULL OR ts IS NULL OR type IS NULL) AS n_rejected,
       count(*) FILTER (WHERE type = 'MT') AS n_mentions,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM parsed
GROUP BY file_no
