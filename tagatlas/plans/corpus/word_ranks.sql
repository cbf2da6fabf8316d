SELECT row_number() OVER by_count AS rnk, word, cnt, (sum(cnt) OVER by_count)::BIGINT AS running_cnt,
       sum(cnt) OVER by_count / sum(cnt) OVER () AS coverage
FROM corpus_counts
WINDOW by_count AS (ORDER BY cnt DESC, word)
