WITH counts AS (
  SELECT (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS end_s, item_id, count(*) AS view_count
  FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts
QUALIFY rank <= 10
