-- Pairs of words that at least two intervals hold, against what chance would give.
WITH lists AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
    FROM interval_words
),
held AS (SELECT DISTINCT UNNEST(words) AS word, line_no FROM lists),
counts AS (SELECT word, COUNT(*) AS n FROM held GROUP BY word),
together AS (
    SELECT a.word AS word_a, b.word AS word_b, COUNT(*) AS n_together
    FROM held a JOIN held b ON a.line_no = b.line_no AND a.word < b.word GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT word_a, word_b, n_together,
       (n_together * (SELECT COUNT(*) FROM interval_words))::DOUBLE / (a.n * b.n) AS lift
FROM together JOIN counts a ON a.word = word_a JOIN counts b ON b.word = word_b
