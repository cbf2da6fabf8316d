SELECT line_id, photo_id, user_nsid, nullif(f[3], '') AS user_nickname,
       CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND f[4] >= '0001'
            THEN try_cast(f[4] AS TIMESTAMP) END AS date_taken,
       date_uploaded, nullif(f[6], '') AS capture_device, nullif(f[7], '') AS title,
       nullif(f[8], '') AS description, user_tags, nullif(f[10], '') AS machine_tags, longitude, latitude,
       try_cast(integers[13] AS INT) AS accuracy, nullif(f[14], '') AS page_url, nullif(f[15], '') AS download_url,
       nullif(f[16], '') AS license_name, nullif(f[17], '') AS license_url, integers[18] AS server_id,
       integers[19] AS farm_id, nullif(f[20], '') AS secret, nullif(f[21], '') AS secret_original,
       nullif(f[22], '') AS extension, try_cast(integers[23] AS INT) AS marker
FROM dump_records
