SELECT make_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300000000) AS window_end, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
       count(*) FILTER (WHERE behavior = 'click') AS click_count
FROM user_behavior, range(1, 13) r(i)
WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy', 'click')
GROUP BY ALL
