SELECT * FROM tag_tallies LEFT JOIN country_boxes USING (country)
