-- Actions per watch list and listed user.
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
tokens AS (
    SELECT list_id, trim(unnest(string_split(user_ids, ',')), ' ') AS token FROM watch_lists
),
members AS (
    SELECT DISTINCT list_id, TRY_CAST(token AS INTEGER) AS userA
    FROM tokens
    WHERE regexp_full_match(token, '[+-]?[0-9]+') AND TRY_CAST(token AS INTEGER) IS NOT NULL
)
SELECT m.list_id, m.userA, count(*) AS count
FROM members m JOIN parsed p ON p.userA = m.userA
GROUP BY m.list_id, m.userA
