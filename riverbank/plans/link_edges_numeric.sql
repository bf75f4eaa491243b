-- 64-bit-keyed edges, comment and blank lines skipped, repeats kept.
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
)
SELECT src, dst FROM num_edges
