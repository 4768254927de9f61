WITH attempts AS (
  SELECT *, coalesce(count(*) FILTER (WHERE result = 'success') OVER (
           PARTITION BY user_id ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM login_attempts
  WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL AND result IN ('failed', 'success')
), failures AS (
  SELECT user_id, earlier, epoch_s, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id, earlier ORDER BY epoch_s, seq) AS pause
  FROM attempts WHERE result = 'failed'
), bursts AS (
  SELECT user_id, earlier, count(*) AS failures, max(epoch_s) AS last_s
  FROM failures GROUP BY user_id, earlier HAVING min(pause) < 2
)
SELECT s.seq AS success_seq, s.user_id, s.epoch_s AS success_epoch_s, s.ip AS success_ip, b.failures,
       s.epoch_s - b.last_s AS seconds_since_failure, count(a.seq) AS requests
FROM attempts s JOIN bursts b USING (user_id, earlier)
LEFT JOIN access_log a ON a.user_id = s.user_id AND a.user_id <> '-'
 AND a.epoch_s >= s.epoch_s AND a.epoch_s < s.epoch_s + 600
WHERE s.result = 'success'
GROUP BY ALL
