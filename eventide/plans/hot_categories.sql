WITH counts AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300 AS end_s, category_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, category_id) AS INTEGER) AS rank,
       category_id, view_count
FROM counts
QUALIFY rank <= 3
