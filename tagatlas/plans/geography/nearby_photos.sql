WITH points AS (
    SELECT photo_id, user_nsid, longitude, latitude FROM photo_rows WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY longitude, latitude, user_nsid) = 1
),
pairs AS (
    SELECT here.photo_id, there.photo_id AS nearby_id,
           there.longitude - here.longitude AS dlon, there.latitude - here.latitude AS dlat,
           sqrt(dlat * dlat + dlon * dlon) AS distance
    FROM points here JOIN points there ON there.longitude BETWEEN here.longitude - 0.11 AND here.longitude + 0.11
    WHERE here.user_nsid <> there.user_nsid
)
SELECT photo_id, row_number() OVER (PARTITION BY photo_id ORDER BY distance, nearby_id) AS rnk, nearby_id, distance
FROM pairs
WHERE distance <= 0.1::DOUBLE
QUALIFY rnk <= 10
