WITH counts AS (
    SELECT file_name, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_files
    FROM corpus_words GROUP BY file_name, word
),
scored AS (SELECT *, cnt * ln((SELECT count(DISTINCT file_name) FROM counts) / n_files) AS score FROM counts)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS rnk,
       word, cnt, n_files, score
FROM scored QUALIFY rnk <= 10
