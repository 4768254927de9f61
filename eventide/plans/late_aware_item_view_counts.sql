WITH timed AS (
  SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE epoch_s IS NOT NULL
)
SELECT make_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300000000) AS window_end,
       item_id, count(*) AS view_count
FROM timed, range(1, 13) r(i)
WHERE behavior = 'pv' AND item_id IS NOT NULL
  AND (m IS NULL OR (CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300 > m - 5)
GROUP BY ALL
