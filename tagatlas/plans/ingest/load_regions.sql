SELECT ordinal, country,
       CASE WHEN min_lon > max_lon OR min_lat > max_lat THEN 'inverted'
            WHEN min_lon = max_lon AND min_lat = max_lat THEN 'point'
            ELSE 'area' END AS shape,
       centre_lon BETWEEN min_lon AND max_lon AND centre_lat BETWEEN min_lat AND max_lat AS centre_inside,
       (SELECT count(*) FROM country_boxes b
        WHERE b.ordinal <> a.ordinal
          AND greatest(a.min_lon, b.min_lon) <= least(a.max_lon, b.max_lon)
          AND greatest(a.min_lat, b.min_lat) <= least(a.max_lat, b.max_lat)) AS n_overlaps
FROM country_boxes a
