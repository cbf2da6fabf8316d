WITH judged AS (
    SELECT *, coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false) AS has_point FROM placed
),
candidates AS (
    SELECT lost.row_id, anchor.photo_id AS anchor_id, anchor.longitude AS est_lon, anchor.latitude AS est_lat,
           abs(epoch_us(anchor.date_taken) - epoch_us(lost.date_taken)) AS gap, anchor.country
    FROM judged lost JOIN judged anchor ON lost.user_nsid = anchor.user_nsid
    WHERE anchor.has_point AND NOT lost.has_point AND gap <= 86400000000
    QUALIFY row_number() OVER (PARTITION BY lost.row_id ORDER BY gap, anchor.date_taken, anchor_id, est_lon, est_lat) = 1
)
SELECT photo_id, anchor_id, est_lon, est_lat, gap // 1000000 AS gap_seconds, candidates.country
FROM judged LEFT JOIN candidates USING (row_id)
WHERE NOT has_point
