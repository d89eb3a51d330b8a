SELECT o.offer_id, o.title, o.list_price, o.currency, count(*)::BIGINT AS purchases,
       CASE WHEN o.list_price IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE abs(p.price - o.list_price) > 0.005) END::BIGINT AS off_list_purchases,
       min(p.price) AS min_price, max(p.price) AS max_price
FROM purchase p JOIN vod_offers o ON p.offer_id = o.offer_id
WHERE p.price IS NOT NULL
GROUP BY o.offer_id, o.title, o.list_price, o.currency
ORDER BY off_list_purchases DESC NULLS LAST, o.offer_id
