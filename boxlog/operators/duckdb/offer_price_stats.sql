SELECT offer_id, count(*)::BIGINT AS purchases, count(DISTINCT device_id)::BIGINT AS devices,
       min(price) AS min_price, max(price) AS max_price
FROM purchase WHERE price IS NOT NULL
GROUP BY offer_id ORDER BY purchases DESC, offer_id
