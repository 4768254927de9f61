SELECT seq, item_id,
       make_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300000000 - 3600000000) AS window_start,
       make_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300000000) AS window_end
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
