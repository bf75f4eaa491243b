-- In-degree of every vertex of the numeric edge list, repeats counted.
WITH tokens AS (
    SELECT regexp_split_to_array(line, '[ \t]+') AS t
    FROM edge_lines
    WHERE line <> '' AND NOT starts_with(line, '#')
),
flags AS (
    SELECT CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS dst
    FROM tokens
),
num_edges AS (SELECT src, dst FROM flags WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT src AS id FROM num_edges UNION SELECT dst FROM num_edges)
SELECT v.id, CAST(count(e.dst) AS BIGINT) AS in_degree
FROM vertices v LEFT JOIN num_edges e ON e.dst = v.id GROUP BY v.id
