SELECT photo_id, user_nsid, date_uploaded, user_tags, longitude, latitude, 'kept' AS origin
FROM photos ANTI JOIN dump_winners USING (photo_id)
UNION ALL
SELECT photo_id, user_nsid, date_uploaded, user_tags, longitude, latitude,
       if(photo_id IN (SELECT photo_id FROM photos), 'replaced', 'inserted')
FROM dump_winners
