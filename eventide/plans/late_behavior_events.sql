WITH timed AS (
  SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE epoch_s IS NOT NULL
)
SELECT seq, epoch_s, m AS max_prior_epoch_s, m - epoch_s AS lag_s
FROM timed WHERE m IS NOT NULL AND epoch_s <= m - 6
