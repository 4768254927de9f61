WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, category_id, behavior, epoch_s ORDER BY seq) AS k
  FROM user_behavior WHERE epoch_s IS NOT NULL
)
SELECT CAST(make_timestamp(CAST(floor(epoch_s / 86400) AS BIGINT) * 86400000000) AS DATE) AS day,
       count(*) AS rows, count(*) FILTER (WHERE k > 1) AS repeated_rows, count(*) FILTER (WHERE k = 1) AS distinct_payloads
FROM numbered GROUP BY 1
