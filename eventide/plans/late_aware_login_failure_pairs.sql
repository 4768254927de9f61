WITH timed AS (
  SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM login_attempts WHERE epoch_s IS NOT NULL
)
, fails AS (
  SELECT * FROM timed WHERE (m IS NULL OR epoch_s >= m) AND result = 'failed' AND user_id IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, a.epoch_s AS first_epoch_s, b.seq AS second_seq, b.epoch_s AS second_epoch_s
FROM fails a JOIN fails b ON a.user_id = b.user_id
 AND (b.epoch_s > a.epoch_s OR (b.epoch_s = a.epoch_s AND b.seq > a.seq)) AND b.epoch_s - a.epoch_s < 2
