SELECT make_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300000000) AS window_end,
       category_id, count(*) AS view_count
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv' AND category_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
