-- Required sample size per arm from the pre-trial A rate (mde 0.03, alpha 0.05, power 0.8).
-- 1.959963984540054 and 0.8416212335729143 are the standard normal quantiles at 0.975 and 0.8.
WITH v AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d,
         upper(regexp_replace(Variant, '^\s+|\s+$', '', 'g')) AS variant,
         coalesce(purchase_TF, false) AS purchase
  FROM ab_trial
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
), ok AS (SELECT * FROM v WHERE d IS NOT NULL AND variant IN ('A', 'B')),
base AS (
  SELECT (count(*) FILTER (WHERE purchase AND d < DATE '2020-08-01' AND variant = 'A'))::DOUBLE
           / nullif(count(*) FILTER (WHERE d < DATE '2020-08-01' AND variant = 'A'), 0) AS p0,
         count(*) FILTER (WHERE d >= DATE '2020-08-01' AND variant = 'B') AS n_b
  FROM ok
), sized AS (
  SELECT p0, 0.03 AS mde, n_b,
         CAST(ceil(pow(1.959963984540054 * sqrt(2 * ((p0 + p0 + 0.03) / 2) * (1 - (p0 + p0 + 0.03) / 2))
              + 0.8416212335729143 * sqrt(p0 * (1 - p0) + (p0 + 0.03) * (1 - (p0 + 0.03))), 2)
              / (0.03 * 0.03)) AS BIGINT) AS n_star
  FROM base
)
SELECT p0, CAST(mde AS DOUBLE) AS mde, n_star, n_b, n_star > n_b AS underpowered FROM sized
