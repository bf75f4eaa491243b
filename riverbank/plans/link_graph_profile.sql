-- One-row profile of the numeric edge list.
WITH tokens AS (
    SELECT line, regexp_split_to_array(line, '[ \t]+') AS t
    FROM edge_lines
    WHERE line <> '' AND NOT starts_with(line, '#')
),
flags AS (
    SELECT line,
           CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS dst
    FROM tokens
),
num_edges AS (
    SELECT src, dst FROM flags WHERE src IS NOT NULL AND dst IS NOT NULL
),
pairs AS (SELECT DISTINCT src, dst FROM num_edges),
vertices AS (SELECT src AS id FROM pairs UNION SELECT dst FROM pairs)
SELECT (SELECT count(*) FROM num_edges) AS n_edges,
       (SELECT count(*) FROM pairs) AS n_distinct_edges,
       (SELECT count(*) FROM pairs WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) FROM vertices WHERE id NOT IN (SELECT dst FROM pairs)) AS n_no_in_edge,
       (SELECT count(*) FROM vertices WHERE id NOT IN (SELECT src FROM pairs)) AS n_no_out_edge,
       (SELECT count(*) FROM flags WHERE src IS NULL OR dst IS NULL) AS n_rejected
