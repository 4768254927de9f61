WITH fails AS (
  SELECT * FROM login_attempts WHERE result = 'failed' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), pairs AS (
  SELECT a.user_id, a.seq AS first_seq, a.epoch_s AS first_epoch_s, a.ip AS first_ip,
         b.seq AS second_seq, b.epoch_s AS second_epoch_s, b.ip AS second_ip
  FROM fails a JOIN fails b ON a.user_id = b.user_id
   AND (b.epoch_s > a.epoch_s OR (b.epoch_s = a.epoch_s AND b.seq > a.seq)) AND b.epoch_s - a.epoch_s < 2
)
SELECT user_id, first_seq, first_ip, first_epoch_s, second_seq, second_ip, second_epoch_s
FROM pairs WHERE first_ip IS NOT NULL AND second_ip IS NOT NULL AND first_ip <> second_ip
