WITH fails AS (
  SELECT * FROM login_attempts WHERE result = 'failed' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), pairs AS (
  SELECT a.user_id, a.seq AS first_seq, a.epoch_s AS first_epoch_s, a.ip AS first_ip,
         b.seq AS second_seq, b.epoch_s AS second_epoch_s, b.ip AS second_ip
  FROM fails a JOIN fails b ON a.user_id = b.user_id
   AND (b.epoch_s > a.epoch_s OR (b.epoch_s = a.epoch_s AND b.seq > a.seq)) AND b.epoch_s - a.epoch_s < 2
)
, members AS (
  SELECT user_id, first_seq AS seq, first_ip AS ip FROM pairs
  UNION SELECT user_id, second_seq, second_ip FROM pairs
)
SELECT p.user_id, count(*) AS pair_count, min(second_epoch_s) AS first_alert_epoch_s,
       max(second_epoch_s) AS last_alert_epoch_s,
       (SELECT count(DISTINCT ip) FROM members m WHERE m.user_id = p.user_id) AS distinct_ips
FROM pairs p GROUP BY p.user_id
