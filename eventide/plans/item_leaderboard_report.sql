WITH board AS (
WITH counts AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300 AS end_s, item_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts
QUALIFY rank <= 1
)
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('No' || CAST(rank - 1 AS VARCHAR) || ':  商品ID=' || CAST(item_id AS VARCHAR) || '  浏览量=' || CAST(view_count AS VARCHAR) || chr(10), '' ORDER BY rank) ||
       repeat('=', 36) || chr(10) || chr(10) AS report
FROM board GROUP BY window_end
