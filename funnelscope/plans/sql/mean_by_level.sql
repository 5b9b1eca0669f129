-- Retention rate per level of each attribute with a normal 95% interval (z = 1.959963984540054).
WITH v AS (
  SELECT 'package_type' AS attribute, CAST(package_type AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'preferred_genre' AS attribute, CAST(preferred_genre AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'intended_use' AS attribute, CAST(intended_use AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'attribution_technical' AS attribute, CAST(attribution_technical AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'attribution_survey' AS attribute, CAST(attribution_survey AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'op_sys' AS attribute, CAST(op_sys AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'plan_type' AS attribute, CAST(plan_type AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'payment_type' AS attribute, CAST(payment_type AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'male_TF' AS attribute, CASE WHEN male_TF THEN 'true' WHEN NOT male_TF THEN 'false' END AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'trial_completed' AS attribute, CASE WHEN trial_completed THEN 'true' WHEN NOT trial_completed THEN 'false' END AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'initial_credit_card_declined' AS attribute, CASE WHEN initial_credit_card_declined THEN 'true' WHEN NOT initial_credit_card_declined THEN 'false' END AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'num_trial_days' AS attribute, CAST(num_trial_days AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'payment_period' AS attribute, CAST(payment_period AS VARCHAR) AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'num_weekly_services_utilized' AS attribute, CASE WHEN num_weekly_services_utilized IS NULL OR isnan(num_weekly_services_utilized) THEN NULL ELSE CAST(num_weekly_services_utilized AS VARCHAR) END AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers UNION ALL
  SELECT 'num_ideal_streaming_services' AS attribute, CASE WHEN num_ideal_streaming_services IS NULL OR isnan(num_ideal_streaming_services) THEN NULL ELSE CAST(num_ideal_streaming_services AS VARCHAR) END AS level, CAST(current_sub_TF AS INTEGER) AS y FROM subscribers
)
SELECT attribute, level, count(*) AS n, avg(y) AS mean, stddev_samp(y) AS std,
       avg(y) - 1.959963984540054 * stddev_samp(y) / sqrt(count(*)) AS ci_low,
       avg(y) + 1.959963984540054 * stddev_samp(y) / sqrt(count(*)) AS ci_high
FROM v WHERE level IS NOT NULL GROUP BY 1, 2
