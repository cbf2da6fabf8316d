SELECT won.country, lost.country AS rival, count(*) AS records, count(*) FILTER (lost.distance = won.distance) AS tied
FROM located won JOIN photo_boxes lost ON lost.row_id = won.row_id AND lost.ordinal <> won.ordinal
GROUP BY ALL
