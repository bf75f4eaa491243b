-- Distinct text-keyed edges.
WITH tokens AS (
    SELECT line, regexp_split_to_array(line, '[ \t]+') AS t FROM edge_lines
),
text_edges AS (
    SELECT t[1] AS src, t[2] AS dst FROM tokens WHERE len(t) >= 2
)
SELECT DISTINCT src, dst FROM text_edges
