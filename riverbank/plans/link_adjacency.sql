-- Sorted distinct neighbours of each text-keyed source.
WITH tokens AS (
    SELECT line, regexp_split_to_array(line, '[ \t]+') AS t FROM edge_lines
),
text_edges AS (
    SELECT t[1] AS src, t[2] AS dst FROM tokens WHERE len(t) >= 2
)
SELECT src, list_sort(list(DISTINCT dst)) AS neighbors, CAST(count(DISTINCT dst) AS INTEGER) AS out_degree
FROM text_edges GROUP BY src
