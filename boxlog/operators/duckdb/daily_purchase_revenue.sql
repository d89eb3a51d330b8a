WITH once AS (
    SELECT DISTINCT ON (line_id) line_id, received_at, currency, price FROM purchase WHERE price IS NOT NULL
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, currency, count(*)::BIGINT AS purchases,
       sum(price) AS revenue
FROM once GROUP BY day, currency ORDER BY day, currency
