-- Cumulative trial counts, rates, z and two-sided p per calendar day.
WITH v AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d,
         upper(regexp_replace(Variant, '^\s+|\s+$', '', 'g')) AS variant,
         coalesce(purchase_TF, false) AS purchase
  FROM ab_trial
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
), daily AS (
  SELECT d,
         count(*) FILTER (WHERE variant = 'A') AS da, count(*) FILTER (WHERE variant = 'B') AS db,
         count(*) FILTER (WHERE variant = 'A' AND purchase) AS ba, count(*) FILTER (WHERE variant = 'B' AND purchase) AS bb
  FROM v WHERE d IS NOT NULL AND d >= DATE '2020-08-01' AND variant IN ('A', 'B') GROUP BY d
), cum AS (
  SELECT d AS day,
         CAST(sum(da) OVER w AS BIGINT) AS n_a, CAST(sum(db) OVER w AS BIGINT) AS n_b,
         sum(ba) OVER w AS buy_a, sum(bb) OVER w AS buy_b
  FROM daily WINDOW w AS (ORDER BY d ROWS UNBOUNDED PRECEDING)
), r AS (
  SELECT day, n_a, n_b,
         CASE WHEN n_a > 0 THEN buy_a::DOUBLE / n_a END AS p_a,
         CASE WHEN n_b > 0 THEN buy_b::DOUBLE / n_b END AS p_b
  FROM cum
), z AS (
  SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND p_a > 0 AND p_a < 1
                 THEN (p_b - p_a) / sqrt(p_a * (1 - p_a) / n_b) END AS z_score
  FROM r
), y AS (SELECT *, abs(z_score) / sqrt(2) AS y FROM z)
SELECT day, n_a, n_b, p_a, p_b, z_score,
       CASE WHEN z_score IS NULL THEN NULL
            WHEN y = 0 THEN 1.0
            WHEN y >= 6.5 THEN 0.0
            ELSE greatest(1.0 - 2 / sqrt(pi()) * exp(-y * y) * list_sum(list_transform(range(0, 161),
                   lambda n: exp(ln(y) + n * ln(2 * y * y) - lgamma(2 * n + 2) + n * ln(2) + lgamma(n + 1)))), 0.0)
       END AS p_value
FROM y
