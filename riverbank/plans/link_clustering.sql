-- Triangles and clustering of every vertex, from all neighbour pairs.
WITH tokens AS (
    SELECT regexp_split_to_array(line, '[ \t]+') AS t
    FROM edge_lines
    WHERE line <> '' AND line NOT LIKE '#%'
),
edges AS (
    SELECT TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst
    FROM tokens
    WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
),
kept AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL),
ids AS (SELECT src AS id FROM kept UNION SELECT dst FROM kept),
linked AS (
    SELECT src AS a, dst AS b FROM kept WHERE src <> dst
    UNION
    SELECT dst, src FROM kept WHERE src <> dst
),
degrees AS (SELECT a AS id, COUNT(*) AS n FROM linked GROUP BY a),
found AS (
    SELECT x.a AS id, COUNT(*) AS n
    FROM linked x JOIN linked y ON x.b = y.a AND y.b > x.b JOIN linked z ON z.a = y.b AND z.b = x.a
    GROUP BY x.a
)
SELECT ids.id, COALESCE(d.n, 0) AS n_neighbors, COALESCE(f.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN COALESCE(f.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0 END::DOUBLE AS clustering
FROM ids LEFT JOIN degrees d USING (id) LEFT JOIN found f USING (id)
