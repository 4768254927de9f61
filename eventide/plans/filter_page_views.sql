SELECT seq, user_id, item_id, category_id, behavior, epoch_s
FROM user_behavior
WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
