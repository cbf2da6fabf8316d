WITH by_photo AS (
    SELECT country, count(*) AS records, count(DISTINCT photo_id) AS distinct_photos,
           count(*) FILTER (marker = 1) AS videos, count(DISTINCT user_nsid) AS owners, max(of_owner) AS top_owner
    FROM (SELECT *, count(*) OVER (PARTITION BY country, user_nsid) AS of_owner FROM located)
    GROUP BY ALL
),
by_tag AS (
    SELECT country, count(DISTINCT row_id) AS tagged, count(*) AS occurrences, count(DISTINCT tag) AS distinct_tags
    FROM located_tags GROUP BY ALL
)
SELECT country, coalesce(records, 0) AS records, coalesce(distinct_photos, 0) AS distinct_photos,
       coalesce(videos, 0) AS videos, coalesce(tagged, 0) AS tagged, coalesce(owners, 0) AS owners,
       coalesce(occurrences, 0) AS occurrences, coalesce(distinct_tags, 0) AS distinct_tags,
       coalesce(top_owner, 0) AS top_owner_records
FROM country_boxes LEFT JOIN by_photo USING (country) LEFT JOIN by_tag USING (country)
