WITH counts AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300 AS end_s, category_id, item_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end, category_id,
       CAST(row_number() OVER (PARTITION BY end_s, category_id ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts
QUALIFY rank <= 3
