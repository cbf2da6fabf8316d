SELECT line_id, longitude, latitude FROM dump_records WHERE longitude IS NOT NULL AND latitude IS NOT NULL
