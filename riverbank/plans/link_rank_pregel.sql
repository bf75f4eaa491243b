-- Message-passing PageRank over the numeric multigraph: every vertex starts at 0.15, superstep 1
-- sends from every edge, later supersteps only from vertices that received in the previous one.
-- Twenty supersteps are spelled out; a superstep with no messages changes nothing.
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
edges AS (SELECT src, dst FROM flags WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
weighted AS (SELECT e.src, e.dst, 1.0 / d.d AS w FROM edges e JOIN deg d USING (src)),
s0 AS (
    SELECT id, CAST(0.15 AS DOUBLE) AS rank, true AS active
    FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
),
m1 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s0 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s1 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s0 s LEFT JOIN m1 m ON m.id = s.id
),
m2 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s1 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s2 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s1 s LEFT JOIN m2 m ON m.id = s.id
),
m3 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s2 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s3 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s2 s LEFT JOIN m3 m ON m.id = s.id
),
m4 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s3 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s4 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s3 s LEFT JOIN m4 m ON m.id = s.id
),
m5 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s4 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s5 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s4 s LEFT JOIN m5 m ON m.id = s.id
),
m6 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s5 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s6 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s5 s LEFT JOIN m6 m ON m.id = s.id
),
m7 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s6 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s7 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s6 s LEFT JOIN m7 m ON m.id = s.id
),
m8 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s7 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s8 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s7 s LEFT JOIN m8 m ON m.id = s.id
),
m9 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s8 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s9 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s8 s LEFT JOIN m9 m ON m.id = s.id
),
m10 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s9 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s10 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s9 s LEFT JOIN m10 m ON m.id = s.id
),
m11 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s10 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s11 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s10 s LEFT JOIN m11 m ON m.id = s.id
),
m12 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s11 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s12 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s11 s LEFT JOIN m12 m ON m.id = s.id
),
m13 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s12 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s13 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s12 s LEFT JOIN m13 m ON m.id = s.id
),
m14 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s13 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s14 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s13 s LEFT JOIN m14 m ON m.id = s.id
),
m15 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s14 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s15 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s14 s LEFT JOIN m15 m ON m.id = s.id
),
m16 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s15 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s16 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s15 s LEFT JOIN m16 m ON m.id = s.id
),
m17 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s16 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s17 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s16 s LEFT JOIN m17 m ON m.id = s.id
),
m18 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s17 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s18 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s17 s LEFT JOIN m18 m ON m.id = s.id
),
m19 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s18 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s19 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s18 s LEFT JOIN m19 m ON m.id = s.id
),
m20 AS (
    SELECT w.dst AS id, sum(s.rank * w.w) AS total
    FROM s19 s JOIN weighted w ON w.src = s.id
    WHERE s.active
    GROUP BY w.dst
),
s20 AS (
    SELECT s.id,
           CASE WHEN m.total IS NOT NULL THEN 0.15 + 0.85 * m.total ELSE s.rank END AS rank,
           m.total IS NOT NULL AS active
    FROM s19 s LEFT JOIN m20 m ON m.id = s.id
)
SELECT id, rank FROM s20
