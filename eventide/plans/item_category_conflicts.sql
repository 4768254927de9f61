WITH per_cat AS (
  SELECT item_id, category_id, count(*) AS n FROM user_behavior
  WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category_id) AS r,
         count(*) OVER (PARTITION BY item_id) AS category_count, sum(n) OVER (PARTITION BY item_id) AS total
  FROM per_cat
)
SELECT item_id, category_count, category_id AS main_category_id, n / total AS main_share
FROM ranked WHERE r = 1 AND category_count >= 2
