WITH requests AS (
  SELECT url, epoch_s, string_split(url, '?')[1] AS raw FROM access_log WHERE url IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
  SELECT make_timestamp((CAST(floor(epoch_s / 5) AS BIGINT) + i) * 5000000) AS window_end, url,
         CASE WHEN raw <> '' AND rtrim(raw, '/') = '' THEN '/' ELSE lower(rtrim(raw, '/')) END AS path,
         count(*) AS view_count
  FROM requests, range(1, 121) r(i) GROUP BY ALL
)
SELECT window_end, url, path, view_count,
       CAST(sum(view_count) OVER (PARTITION BY window_end, path) AS BIGINT) AS path_view_count
FROM counts
