-- Sorted neighbour ids of every linked interval.
WITH vertices AS (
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
)
SELECT dst AS id, list_sort(list(src)) AS neighbors, count(*) AS n_neighbors
FROM edges GROUP BY dst
