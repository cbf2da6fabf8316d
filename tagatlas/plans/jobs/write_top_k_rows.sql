SELECT replace(replace(text, chr(10), '%0A'), chr(13), '%0D') AS line
FROM (SELECT country || chr(9) || replace(tag, chr(9), ':') || ':' || cnt AS text FROM tally_leaders)
