-- Purchase rate per variant over the trial, the pre-trial period and all data.
WITH v AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d,
         upper(regexp_replace(Variant, '^\s+|\s+$', '', 'g')) AS variant,
         coalesce(purchase_TF, false) AS purchase
  FROM ab_trial
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
), ok AS (
  SELECT *, CASE WHEN d >= DATE '2020-08-01' THEN 'trial' ELSE 'pre_trial' END AS period
  FROM v WHERE d IS NOT NULL AND variant IN ('A', 'B')
), both_periods AS (
  SELECT period, variant, purchase FROM ok
  UNION ALL
  SELECT 'all', variant, purchase FROM ok
)
SELECT period, variant, count(*) AS n,
       count(*) FILTER (WHERE purchase) AS purchases,
       (count(*) FILTER (WHERE purchase)) / count(*) AS rate
FROM both_periods
GROUP BY 1, 2
