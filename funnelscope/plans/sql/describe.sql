-- Count, mean, sample deviation, extremes and interpolated quartiles per numeric column.
WITH v AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS value FROM subscribers WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) UNION ALL
  SELECT 'num_weekly_services_utilized' AS column_name, CAST(num_weekly_services_utilized AS DOUBLE) AS value FROM subscribers WHERE num_weekly_services_utilized IS NOT NULL AND NOT isnan(CAST(num_weekly_services_utilized AS DOUBLE)) UNION ALL
  SELECT 'weekly_consumption_hour' AS column_name, CAST(weekly_consumption_hour AS DOUBLE) AS value FROM subscribers WHERE weekly_consumption_hour IS NOT NULL AND NOT isnan(CAST(weekly_consumption_hour AS DOUBLE)) UNION ALL
  SELECT 'num_ideal_streaming_services' AS column_name, CAST(num_ideal_streaming_services AS DOUBLE) AS value FROM subscribers WHERE num_ideal_streaming_services IS NOT NULL AND NOT isnan(CAST(num_ideal_streaming_services AS DOUBLE)) UNION ALL
  SELECT 'monthly_price' AS column_name, CAST(monthly_price AS DOUBLE) AS value FROM subscribers WHERE monthly_price IS NOT NULL AND NOT isnan(CAST(monthly_price AS DOUBLE)) UNION ALL
  SELECT 'discount_price' AS column_name, CAST(discount_price AS DOUBLE) AS value FROM subscribers WHERE discount_price IS NOT NULL AND NOT isnan(CAST(discount_price AS DOUBLE)) UNION ALL
  SELECT 'join_fee' AS column_name, CAST(join_fee AS DOUBLE) AS value FROM subscribers WHERE join_fee IS NOT NULL AND NOT isnan(CAST(join_fee AS DOUBLE)) UNION ALL
  SELECT 'months_per_bill_period' AS column_name, CAST(months_per_bill_period AS DOUBLE) AS value FROM subscribers WHERE months_per_bill_period IS NOT NULL AND NOT isnan(CAST(months_per_bill_period AS DOUBLE)) UNION ALL
  SELECT 'num_trial_days' AS column_name, CAST(num_trial_days AS DOUBLE) AS value FROM subscribers WHERE num_trial_days IS NOT NULL AND NOT isnan(CAST(num_trial_days AS DOUBLE)) UNION ALL
  SELECT 'payment_period' AS column_name, CAST(payment_period AS DOUBLE) AS value FROM subscribers WHERE payment_period IS NOT NULL AND NOT isnan(CAST(payment_period AS DOUBLE))
)
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM v GROUP BY 1
