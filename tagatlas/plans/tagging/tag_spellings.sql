SELECT tag, sum(uses)::BIGINT AS cnt, count(*) AS spellings,
       first(spelling ORDER BY uses DESC, spelling) AS top_spelling, max(uses) AS top_cnt
FROM (SELECT tag, spelling, count(*) AS uses FROM photo_tags GROUP BY ALL)
GROUP BY tag HAVING count(*) >= 2
