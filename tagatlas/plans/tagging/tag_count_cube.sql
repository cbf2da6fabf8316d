SELECT grouping(country, taken_year, marker)::INT AS totalled, country, taken_year, marker, count(*) AS cnt,
       count(DISTINCT tag) AS distinct_tags, count(DISTINCT user_nsid) AS owners
FROM (SELECT *, year(date_taken)::INT AS taken_year FROM located_tags)
GROUP BY CUBE (country, taken_year, marker) HAVING count(*) > 0
