WITH shards AS (
    SELECT country, tag, count(*) AS cnt,
           row_number() OVER (PARTITION BY file_name, country ORDER BY count(*) DESC, tag) AS place
    FROM dump_tags GROUP BY file_name, country, tag
),
pruned AS (
    SELECT country, factor, tag, sum(cnt) AS kept,
           row_number() OVER (PARTITION BY country, factor ORDER BY kept DESC, tag) AS pruned_rnk
    FROM (SELECT *, unnest([1, 3, 10]) AS factor FROM shards) WHERE place <= 10 * factor
    GROUP BY country, factor, tag QUALIFY pruned_rnk <= 10
),
pruned_lists AS (
    SELECT country, factor, list(tag ORDER BY pruned_rnk) AS tags, count(*) FILTER (kept < cnt) AS undercounted,
           sum(cnt - kept)::BIGINT AS lost
    FROM pruned JOIN dump_counts USING (country, tag) GROUP BY ALL
),
true_lists AS (SELECT country, list(tag ORDER BY rnk) AS true_tags FROM dump_ranks WHERE rnk <= 10 GROUP BY ALL)
SELECT country, factor, len(true_tags) - len(list_intersect(true_tags, tags)) AS missing, undercounted, lost,
       tags = true_tags AND lost = 0 AS same_list
FROM pruned_lists JOIN true_lists USING (country)
