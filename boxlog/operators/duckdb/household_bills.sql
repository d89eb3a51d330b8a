WITH bought AS (SELECT DISTINCT ON (line_id) * FROM purchase WHERE price IS NOT NULL),
owned AS (
    SELECT b.received_at, b.price, d.household_id, coalesce(nullif(b.currency, ''), o.currency) AS currency
    FROM bought b ASOF LEFT JOIN device_registry d ON b.device_id = d.device_id AND b.received_at >= d.updated_at
    LEFT JOIN vod_offers o ON o.offer_id = b.offer_id
)
SELECT household_id, date_trunc('month', received_at)::DATE AS month, currency, count(*) AS purchases, sum(price) AS amount
FROM owned WHERE household_id IS NOT NULL AND currency IN (SELECT currency FROM vod_offers)
GROUP BY ALL
