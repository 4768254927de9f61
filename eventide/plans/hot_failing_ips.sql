WITH counts AS (
  SELECT (CAST(floor(epoch_s / 5) AS BIGINT) + i) * 5 AS end_s, ip, count(*) AS failure_count
  FROM login_attempts, range(1, 121) r(i)
  WHERE result = 'failed' AND ip IS NOT NULL AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY failure_count DESC, ip) AS INTEGER) AS rank,
       ip, failure_count
FROM counts
QUALIFY rank <= 3
