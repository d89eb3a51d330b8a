SELECT count(*)::BIGINT AS record_count
FROM diagnostic WHERE guarded AND has_bad_blocks
