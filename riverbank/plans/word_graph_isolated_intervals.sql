-- Intervals sharing no word with any other interval.
WITH vertices AS (
    SELECT line_no AS id,
           CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
    FROM interval_words
),
postings AS (SELECT DISTINCT id, unnest(words) AS word FROM vertices),
shared AS (SELECT word FROM postings GROUP BY word HAVING count(*) >= 2),
linked AS (SELECT DISTINCT id FROM postings JOIN shared USING (word))
SELECT id, words FROM vertices WHERE id NOT IN (SELECT id FROM linked)
