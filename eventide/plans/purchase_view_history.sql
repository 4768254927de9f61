WITH actions AS (
  SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.epoch_s AS buy_epoch_s, count(v.seq) AS views_before,
       arg_max(v.seq, (v.epoch_s, v.seq)) AS last_view_seq, b.epoch_s - max(v.epoch_s) AS seconds_since_view
FROM actions b LEFT JOIN actions v
  ON v.behavior = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id
 AND (v.epoch_s < b.epoch_s OR (v.epoch_s = b.epoch_s AND v.seq < b.seq))
WHERE b.behavior = 'buy'
GROUP BY b.seq, b.user_id, b.item_id, b.epoch_s
