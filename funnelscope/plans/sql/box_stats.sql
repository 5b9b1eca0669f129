-- Quartiles, whiskers within 1.5 IQR and outlier counts of selected columns.
WITH v AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS value FROM subscribers WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND age < 100 UNION ALL
  SELECT 'monthly_price' AS column_name, CAST(monthly_price AS DOUBLE) AS value FROM subscribers WHERE monthly_price IS NOT NULL AND NOT isnan(CAST(monthly_price AS DOUBLE)) UNION ALL
  SELECT 'discount_price' AS column_name, CAST(discount_price AS DOUBLE) AS value FROM subscribers WHERE discount_price IS NOT NULL AND NOT isnan(CAST(discount_price AS DOUBLE)) UNION ALL
  SELECT 'join_fee' AS column_name, CAST(join_fee AS DOUBLE) AS value FROM subscribers WHERE join_fee IS NOT NULL AND NOT isnan(CAST(join_fee AS DOUBLE)) UNION ALL
  SELECT 'payment_period' AS column_name, CAST(payment_period AS DOUBLE) AS value FROM subscribers WHERE payment_period IS NOT NULL AND NOT isnan(CAST(payment_period AS DOUBLE))
), q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1
)
SELECT column_name, count(*) AS n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT (value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1))) AS outliers
FROM v JOIN q USING (column_name) GROUP BY column_name, q1, median, q3
