WITH uploads AS (
    SELECT user_nsid, date_uploaded, coalesce(n_tags, 0) AS n_tags,
           date_uploaded > lag(date_uploaded) OVER (PARTITION BY user_nsid ORDER BY date_uploaded)
                           + INTERVAL 30 MINUTES AS opens
    FROM photo_rows LEFT JOIN tags_per_row USING (row_id) WHERE date_uploaded IS NOT NULL
)
SELECT user_nsid, min(date_uploaded) AS first_upload, max(date_uploaded) AS last_upload, count(*) AS records,
       sum(n_tags)::BIGINT AS occurrences
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_nsid ORDER BY date_uploaded) AS session FROM uploads)
GROUP BY user_nsid, session
