SELECT file_id, line_no, line FROM packed_lines
