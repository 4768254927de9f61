WITH counts AS (
  SELECT (CAST(floor(epoch_s / 5) AS BIGINT) + i) * 5 AS end_s, url, count(*) AS view_count
  FROM access_log, range(1, 121) r(i)
  WHERE url IS NOT NULL AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, url) AS INTEGER) AS rank,
       url, view_count
FROM counts
QUALIFY rank <= 1
