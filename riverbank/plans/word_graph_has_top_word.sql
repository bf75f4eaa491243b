-- Each linked interval flagged by whether it holds the top word.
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
linked AS (SELECT DISTINCT src AS id FROM edges),
top AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(s.words) AS word FROM sized s JOIN linked USING (id))
    GROUP BY word
    ORDER BY n DESC, word
    LIMIT 1
)
SELECT l.id, CAST(CASE WHEN list_contains(s.words, (SELECT word FROM top)) THEN 1 ELSE 0 END AS INTEGER) AS has_word
FROM linked l JOIN sized s USING (id)
