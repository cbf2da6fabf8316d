SELECT word || chr(9) || cnt AS line FROM packed_counts
