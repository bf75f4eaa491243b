-- Mean word count of each linked interval's neighbours.
WITH vertices AS (
    SELECT line_no AS id,
           CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
    FROM interval_words
),
sized AS (SELECT id, words, CAST(len(words) AS INTEGER) AS n_words FROM vertices),
postings AS (SELECT DISTINCT id, unnest(words) AS word FROM vertices),
edges AS (
    SELECT DISTINCT a.id AS src, b.id AS dst
    FROM postings a JOIN postings b ON a.word = b.word
    WHERE a.id <> b.id
),
linked AS (SELECT DISTINCT src AS id FROM edges)
SELECT e.dst AS id, avg(s.n_words) AS avg_words FROM edges e JOIN sized s ON s.id = e.src GROUP BY e.dst
