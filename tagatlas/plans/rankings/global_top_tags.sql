SELECT row_number() OVER (ORDER BY count(*) DESC, tag) AS rnk, tag, count(*) AS cnt,
       count(country) AS located_cnt, count(DISTINCT country) AS countries
FROM photo_tags GROUP BY tag QUALIFY rnk <= 100
