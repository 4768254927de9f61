SELECT make_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300000000) AS window_end,
       count(*) AS views, count(DISTINCT item_id) AS distinct_items, count(DISTINCT user_id) AS distinct_users
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
