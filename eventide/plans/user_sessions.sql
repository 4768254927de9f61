WITH actions AS (
  SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pause
  FROM user_behavior WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= 1800)
            OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM actions
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, visit
