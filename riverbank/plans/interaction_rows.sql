-- Every interaction line parsed: ids are signed 32-bit integers, timestamps strict UTC.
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
)
SELECT file_no, userA, userB, ts, type FROM parsed
