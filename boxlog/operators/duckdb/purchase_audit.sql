WITH bought AS (SELECT DISTINCT line_id, received_at, device_id, offer_id, price, currency FROM purchase WHERE price IS NOT NULL),
judged AS (
    SELECT b.*, o.list_price,
           CASE WHEN o.offer_id IS NULL THEN 'unknown_offer'
                WHEN b.received_at < o.available_from OR b.received_at >= o.available_to THEN 'not_available'
                WHEN b.currency <> '' AND b.currency IS DISTINCT FROM o.currency THEN 'wrong_currency'
                WHEN b.price > o.list_price + 0.005 THEN 'above_list_price' END AS reason
    FROM bought b LEFT JOIN vod_offers o ON o.offer_id = b.offer_id
)
SELECT line_id, received_at, device_id, offer_id, price, currency, list_price, reason FROM judged WHERE reason IS NOT NULL
