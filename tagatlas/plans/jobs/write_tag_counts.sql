SELECT replace(replace(country || ':' || tag || chr(9) || cnt, chr(10), '%0A'), chr(13), '%0D') AS line
FROM merged_tallies
