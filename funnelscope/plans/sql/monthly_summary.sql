-- Exposures, bookings and conversion rate per calendar month and variant.
WITH v AS (
  SELECT id,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d,
         upper(regexp_replace(Variant, '^\s+|\s+$', '', 'g')) AS variant,
         coalesce(purchase_TF, false) AS purchase
  FROM ab_trial
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, variant,
       count(id) AS num_exposures,
       count(*) FILTER (WHERE purchase) AS num_bookings,
       CASE WHEN count(id) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE purchase)) / count(id) END AS conv_rate
FROM v
WHERE d IS NOT NULL AND variant IN ('A', 'B')
GROUP BY 1, 2, 3
