WITH exploded AS (
    SELECT line_id, event_code, unnest(range(1, len(attrs) + 1)) AS position, unnest(attrs) AS a
    FROM usable
)
SELECT line_id, event_code, position::INTEGER AS position, a.name AS name, a.value AS value FROM exploded
