-- One-row summary of the shared-word graph.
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
components AS (SELECT id, min(other) AS component FROM reach GROUP BY id),
sized AS (SELECT id, words FROM vertices),
linked AS (SELECT DISTINCT src AS id FROM edges),
top AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(s.words) AS word FROM sized s JOIN linked USING (id))
    GROUP BY word
    ORDER BY n DESC, word
    LIMIT 1
)
SELECT (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(DISTINCT component) FROM components) AS n_components,
       (SELECT count(*) FROM vertices) - (SELECT count(*) FROM linked) AS n_isolated,
       (SELECT max(size) FROM (SELECT count(*) AS size FROM components GROUP BY component)) AS largest_component,
       (SELECT word FROM top) AS top_word,
       (SELECT n FROM top) AS top_word_count
