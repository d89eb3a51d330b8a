SELECT DISTINCT ON (line_id) line_id, received_at, source_file, line FROM box_log
