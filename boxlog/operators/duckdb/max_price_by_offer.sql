SELECT offer_id, max(price) AS max_price
FROM purchase WHERE price IS NOT NULL
GROUP BY offer_id ORDER BY max_price DESC, offer_id
