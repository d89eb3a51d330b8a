SELECT line_id, received_at, line AS raw_line
FROM diagnostic WHERE guarded AND has_bad_blocks
