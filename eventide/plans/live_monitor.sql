WITH views AS (
  SELECT DISTINCT unnest(range(CAST(floor(epoch_s / 300) AS BIGINT) + 1, CAST(floor(epoch_s / 300) AS BIGINT) + 13)) AS window_end
  FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), requests AS (
  SELECT DISTINCT unnest(range(CAST(floor(epoch_s / 5) AS BIGINT) + 1, CAST(floor(epoch_s / 5) AS BIGINT) + 121)) AS window_end
  FROM access_log WHERE url IS NOT NULL AND epoch_s IS NOT NULL
), fails AS (
  SELECT * FROM login_attempts WHERE result = 'failed' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), pairs AS (
  SELECT a.seq FROM fails a JOIN fails b ON a.user_id = b.user_id AND a.seq < b.seq AND abs(b.epoch_s - a.epoch_s) < 2
), fields AS (
  SELECT string_split(value, ',') AS f FROM order_lines
), creates AS (
  SELECT regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS price FROM fields
  WHERE len(f) >= 4 AND f[2] = '1'
    AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
), orders AS (
  SELECT price FROM creates
  WHERE regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(price AS DOUBLE))
)
SELECT 'user_behavior' AS feed, (SELECT count(*) FROM user_behavior) AS rows_read, (SELECT count(*) FROM views) AS results
UNION ALL SELECT 'access_log', (SELECT count(*) FROM access_log), (SELECT count(*) FROM requests)
UNION ALL SELECT 'login_attempts', (SELECT count(*) FROM login_attempts), (SELECT count(*) FROM pairs)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM orders)
