WITH timed AS (
  SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM access_log WHERE epoch_s IS NOT NULL
)
SELECT make_timestamp((CAST(floor(epoch_s / 5) AS BIGINT) + i) * 5000000) AS window_end,
       url, count(*) AS view_count
FROM timed, range(1, 121) r(i)
WHERE url IS NOT NULL
  AND (m IS NULL OR (CAST(floor(epoch_s / 5) AS BIGINT) + i) * 5 > m - 5)
GROUP BY ALL
