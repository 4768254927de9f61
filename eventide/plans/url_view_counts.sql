SELECT make_timestamp((CAST(floor(epoch_s / 5) AS BIGINT) + i) * 5000000) AS window_end,
       url, count(*) AS view_count
FROM access_log, range(1, 121) r(i)
WHERE url IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
