WITH active AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day
  FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), cohorts AS (
  SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, day - cohort_day AS days_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
