-- The ten most frequent words of every ten documents, numbered by line.
WITH words AS (
    SELECT CAST(floor(doc_id / 10) AS BIGINT) AS interval_no, UNNEST(regexp_split_to_array(text, '[ \t\n\r,]+')) AS word FROM documents
),
counts AS (SELECT interval_no, word, COUNT(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY interval_no ORDER BY n DESC, word) AS place FROM counts)
SELECT ROW_NUMBER() OVER (ORDER BY interval_no) - 1 AS line_no, interval_no, LIST(word ORDER BY place) AS words
FROM ranked WHERE place <= 10 GROUP BY interval_no
