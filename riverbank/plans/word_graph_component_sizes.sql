-- Intervals per component, singletons included.
WITH RECURSIVE vertices AS (
    SELECT line_no AS id,
           CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
    FROM interval_words
),
postings AS (SELECT DISTINCT id, unnest(words) AS word FROM vertices),
edges AS (
    SELECT DISTINCT a.id AS src, b.id AS dst
    FROM postings a JOIN postings b ON a.word = b.word
    WHERE a.id <> b.id
),
reach(id, other) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT r.id, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
components AS (SELECT id, min(other) AS component FROM reach GROUP BY id)
SELECT component, count(*) AS size FROM components GROUP BY component
