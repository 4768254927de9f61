WITH split_lines AS (
  SELECT seq, value, string_split(value, ',') AS f FROM order_lines
), typed AS (
  SELECT seq, value, len(f) AS n, f[1] AS order_id, f[2] AS status, f[3] AS time_text,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS event_time,
         regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS price_text
  FROM split_lines
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(price_text AS DOUBLE))
              THEN TRY_CAST(price_text AS DOUBLE) END AS price
  FROM typed
), lines AS (
  SELECT seq, value, order_id, status, time_text, event_time, CAST(epoch(event_time) AS BIGINT) AS t, price,
         CASE WHEN n < 4 THEN 'too_few_fields' WHEN event_time IS NULL THEN 'bad_time'
              WHEN price IS NULL THEN 'bad_price' END AS reject_reason
  FROM parsed
)
SELECT 'user_behavior' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE epoch_s IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE epoch_s IS NOT NULL AND item_id IS NULL) AS null_key_rows FROM user_behavior
UNION ALL
SELECT 'access_log', count(*), count(*) FILTER (WHERE epoch_s IS NULL),
       count(*) FILTER (WHERE epoch_s IS NOT NULL AND url IS NULL) FROM access_log
UNION ALL
SELECT 'login_attempts', count(*), count(*) FILTER (WHERE epoch_s IS NULL),
       count(*) FILTER (WHERE epoch_s IS NOT NULL AND user_id IS NULL) FROM login_attempts
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE reject_reason IS NOT NULL), 0 FROM lines
