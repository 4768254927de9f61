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
), ev AS (
  SELECT * FROM lines WHERE reject_reason IS NULL AND status IN ('1', '2')
), matched AS (
  SELECT c.seq AS create_seq, c.order_id, c.status AS c_status, c.time_text AS c_text, c.event_time AS c_time,
         c.t AS c_t, c.price AS c_price, p.seq AS pay_seq, p.status AS p_status, p.time_text AS p_text,
         p.event_time AS p_time, p.t AS p_t, p.price AS p_price,
         CASE WHEN p.seq IS NULL THEN 'timeout' ELSE 'paid' END AS outcome
  FROM ev c LEFT JOIN ev p ON p.status = '2' AND p.order_id = c.order_id
   AND (p.t > c.t OR (p.t = c.t AND p.seq > c.seq)) AND p.t < c.t + 900
  WHERE c.status = '1'
  QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.t, p.seq) = 1
)
SELECT seq, order_id, status, time_text, event_time, price FROM ev
