-- Subscribers fully outer-matched with their de-duplicated spend tier.
WITH subs AS (
  SELECT subid, current_sub_TF, attribution_technical, attribution_survey FROM subscribers
), tiers AS (SELECT DISTINCT subid, tier FROM subscriber_tiers),
merged AS (
  SELECT coalesce(s.subid, t.subid) AS subid, t.tier, s.subid IS NOT NULL AS in_subscribers,
         s.current_sub_TF, s.attribution_technical, s.attribution_survey
  FROM subs s FULL OUTER JOIN tiers t ON s.subid = t.subid
), counted AS (
  SELECT * FROM merged
  WHERE tier IS NOT NULL AND attribution_technical IS NOT NULL AND current_sub_TF IS NOT NULL
), status AS (
  SELECT tier, count(*) FILTER (WHERE current_sub_TF) AS n_current,
         count(*) FILTER (WHERE NOT current_sub_TF) AS n_lapsed
  FROM counted GROUP BY tier
), conv AS (
  SELECT tier, attribution_technical AS channel,
         count(*) FILTER (WHERE current_sub_TF) AS n_current,
         count(*) FILTER (WHERE NOT current_sub_TF) AS n_lapsed
  FROM counted GROUP BY 1, 2
), spend AS (
  SELECT CAST(regexp_extract(tier, '(\d+)', 1) AS INTEGER) AS tier, e.key AS channel, CAST(e.value AS DOUBLE) AS spend
  FROM tier_spend,
       LATERAL (SELECT unnest(map_entries(json_transform(replace(spend, '''', '"'), '"MAP(VARCHAR, DOUBLE)"'))) AS e)
), grid AS (
  SELECT t.tier, c.channel FROM (SELECT DISTINCT tier FROM spend) t CROSS JOIN (SELECT DISTINCT channel FROM spend) c
), marginal AS (
  SELECT g.tier, g.channel, coalesce(s.spend, 0.0) AS spend_level,
         coalesce(s.spend, 0.0) - coalesce(lag(coalesce(s.spend, 0.0)) OVER (PARTITION BY g.channel ORDER BY g.tier), 0.0) + 0.0 AS marginal_spend
  FROM grid g LEFT JOIN spend s USING (tier, channel)
), tier_totals AS (
  SELECT tier, sum(marginal_spend) AS marginal_spend, sum(spend_level) AS spend_level FROM marginal GROUP BY tier
), rev AS (
  SELECT tier, n_current, 4.7343 * n_current * 4 * tier AS revenue FROM status
), clv AS (
  SELECT r.tier, tt.marginal_spend AS cost,
         CASE WHEN s.n_current <> 0 THEN (r.revenue - tt.marginal_spend) / s.n_current END AS clv,
         CASE WHEN s.n_lapsed <> 0 THEN (0.0 - tt.marginal_spend) / s.n_lapsed END AS lapsed_clv
  FROM rev r JOIN status s USING (tier) JOIN tier_totals tt USING (tier)
), cac AS (
  SELECT s.tier, tt.marginal_spend, s.n_current, s.n_lapsed,
         CASE WHEN s.n_current <> 0 THEN tt.marginal_spend / s.n_current END AS cac,
         CASE WHEN s.n_lapsed <> 0 THEN tt.marginal_spend / s.n_lapsed END AS lapsed_cac
  FROM status s JOIN tier_totals tt USING (tier)
)
SELECT subid, tier, in_subscribers, current_sub_TF, attribution_technical, attribution_survey FROM merged
