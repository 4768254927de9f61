WITH views AS (
  SELECT user_id, item_id, epoch_s, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w AS next_s
  FROM user_behavior
  WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), moves AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS users
  FROM views WHERE item_id <> next_item_id AND next_s - epoch_s < 3600 GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS rank, next_item_id, users
FROM moves QUALIFY rank <= 3
