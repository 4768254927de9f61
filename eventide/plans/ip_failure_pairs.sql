WITH fails AS (
  SELECT * FROM login_attempts WHERE result = 'failed' AND ip IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT a.ip, a.seq AS first_seq, a.user_id AS first_user_id, a.epoch_s AS first_epoch_s,
       b.seq AS second_seq, b.user_id AS second_user_id, b.epoch_s AS second_epoch_s
FROM fails a JOIN fails b ON a.ip = b.ip
 AND (b.epoch_s > a.epoch_s OR (b.epoch_s = a.epoch_s AND b.seq > a.seq)) AND b.epoch_s - a.epoch_s < 2
