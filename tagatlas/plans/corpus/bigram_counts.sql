WITH paragraphs AS (
    SELECT line_id,
           count(*) FILTER (trim_padding(line) = '') OVER (PARTITION BY file_name ORDER BY line_id) AS paragraph
    FROM corpus_lines
),
pairs AS (
    SELECT word, lead(word) OVER (PARTITION BY file_name, paragraph ORDER BY line_id, word_no) AS next_word
    FROM corpus_words JOIN paragraphs USING (line_id)
)
SELECT word, next_word, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs WHERE next_word IS NOT NULL GROUP BY word, next_word
