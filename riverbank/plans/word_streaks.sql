-- The longest stretch of consecutive intervals that hold each word.
WITH lists AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
    FROM interval_words
),
held AS (SELECT DISTINCT UNNEST(words) AS word, line_no FROM lists),
grouped AS (SELECT word, line_no, line_no - ROW_NUMBER() OVER (PARTITION BY word ORDER BY line_no) AS g FROM held),
streaks AS (SELECT word, MIN(line_no) AS a, MAX(line_no) AS b, COUNT(*) AS n FROM grouped GROUP BY word, g),
best AS (SELECT *, SUM(n) OVER (PARTITION BY word) AS total, ROW_NUMBER() OVER (PARTITION BY word ORDER BY n DESC, a) AS place FROM streaks)
SELECT word, a AS first_interval, b AS last_interval, total::BIGINT AS n_intervals FROM best WHERE place = 1
