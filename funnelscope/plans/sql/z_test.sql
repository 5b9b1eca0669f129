-- One-sample z test of trial B against trial A's rate (alpha 0.05, two-sided).
-- The p-value is erfc(|z| / sqrt 2) from the positive series of erf; 1.959963984540054
-- is the standard normal quantile at 0.975.
WITH v AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d,
         upper(regexp_replace(Variant, '^\s+|\s+$', '', 'g')) AS variant,
         coalesce(purchase_TF, false) AS purchase
  FROM ab_trial
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
), arms AS (
  SELECT count(*) FILTER (WHERE variant = 'A') AS n_a,
         count(*) FILTER (WHERE variant = 'B') AS n_b,
         (count(*) FILTER (WHERE variant = 'A' AND purchase))::DOUBLE / nullif(count(*) FILTER (WHERE variant = 'A'), 0) AS p_a,
         (count(*) FILTER (WHERE variant = 'B' AND purchase))::DOUBLE / nullif(count(*) FILTER (WHERE variant = 'B'), 0) AS p_b
  FROM v WHERE d >= DATE '2020-08-01' AND variant IN ('A', 'B')
), z AS (
  SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND p_a > 0 AND p_a < 1
                 THEN (p_b - p_a) / sqrt(p_a * (1 - p_a) / n_b) END AS z_score
  FROM arms
), y AS (SELECT *, abs(z_score) / sqrt(2) AS y FROM z),
p AS (
  SELECT *, CASE WHEN z_score IS NULL THEN NULL
                 WHEN y = 0 THEN 1.0
                 WHEN y >= 6.5 THEN 0.0
                 ELSE greatest(1.0 - 2 / sqrt(pi()) * exp(-y * y) * list_sum(list_transform(range(0, 161),
                        lambda n: exp(ln(y) + n * ln(2 * y * y) - lgamma(2 * n + 2) + n * ln(2) + lgamma(n + 1)))), 0.0)
            END AS p_value
  FROM y
)
SELECT n_a, n_b, p_a, p_b, z_score, 1.959963984540054 AS z_crit, p_value, p_value <= 0.05 AS reject FROM p
