SELECT line_id, len(f)::INTEGER AS field_count, f[1] AS field_0, f[2] AS field_1, f[3] AS field_2,
       f[4] AS field_3, f[5] AS field_4, f[6] AS field_5,
       CASE WHEN len(f) > 6 THEN f[7:] ELSE [] END AS extras
FROM split
