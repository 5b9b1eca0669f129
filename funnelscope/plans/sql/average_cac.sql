-- Total spend over credited conversions per model and channel.
WITH raw AS (
  SELECT DISTINCT journey_id, convert_TF AS converted, tier,
    list_filter(
      [lower(regexp_replace(touch1, '^\s+|\s+$', '', 'g')), lower(regexp_replace(touch2, '^\s+|\s+$', '', 'g')),
       lower(regexp_replace(touch3, '^\s+|\s+$', '', 'g')), lower(regexp_replace(touch4, '^\s+|\s+$', '', 'g')),
       lower(regexp_replace(touch5, '^\s+|\s+$', '', 'g')), lower(regexp_replace(touch6, '^\s+|\s+$', '', 'g')),
       lower(regexp_replace(touch7, '^\s+|\s+$', '', 'g')), lower(regexp_replace(touch8, '^\s+|\s+$', '', 'g')),
       lower(regexp_replace(touch9, '^\s+|\s+$', '', 'g')), lower(regexp_replace(touch10, '^\s+|\s+$', '', 'g'))],
      lambda x: x IS NOT NULL AND x <> '') AS path
  FROM journeys
), paths AS (SELECT *, len(path) AS n FROM raw),
touches AS (
  SELECT journey_id, converted, tier, n, path, unnest(range(n)) AS pos FROM paths
), credit AS (
  SELECT journey_id, tier, path[pos + 1] AS channel,
         CASE WHEN pos = n - 1 THEN 1.0 ELSE 0.0 END AS last_touch_point,
         CASE WHEN pos = 0 THEN 1.0 ELSE 0.0 END AS first_touch_point,
         0.0 AS last_nondirect_touch_point,
         1.0 / n AS linear,
         CASE WHEN n = 1 THEN 1.0
              WHEN n = 2 THEN 0.5
              WHEN pos = 0 THEN 0.4 WHEN pos = n - 1 THEN 0.4
              ELSE (1.0 - 0.4 - 0.4) / (n - 2) END AS position
  FROM touches WHERE converted
  UNION ALL
  SELECT journey_id, tier,
         coalesce(list_filter(path, lambda x: x <> 'direct')[-1], 'direct'),
         0.0, 0.0, 1.0, 0.0, 0.0
  FROM paths WHERE converted
), credit_long AS (
  UNPIVOT credit ON last_touch_point, first_touch_point, last_nondirect_touch_point, linear, position
  INTO NAME model VALUE credit
), channels AS (
  SELECT DISTINCT unnest(path) AS channel FROM paths UNION SELECT 'direct'
), models AS (
  SELECT unnest(['last_touch_point', 'first_touch_point', 'last_nondirect_touch_point', 'linear', 'position']) AS model
), spend AS (
  SELECT CAST(regexp_extract(tier, '(\d+)', 1) AS INTEGER) AS tier, e.key AS channel, CAST(e.value AS DOUBLE) AS spend
  FROM journey_spend,
       LATERAL (SELECT unnest(map_entries(json_transform(replace(spend, '''', '"'), '"MAP(VARCHAR, DOUBLE)"'))) AS e)
)
, cc AS (
  SELECT m.model, c.channel, coalesce(sum(l.credit), 0.0) AS conversions
  FROM models m CROSS JOIN channels c
  LEFT JOIN credit_long l ON l.model = m.model AND l.channel = c.channel GROUP BY 1, 2
), ts AS (SELECT channel, sum(spend) AS total_spend FROM spend GROUP BY 1)
SELECT cc.model, cc.channel, cc.conversions, coalesce(ts.total_spend, 0.0) AS total_spend,
       CASE WHEN cc.conversions <> 0 THEN coalesce(ts.total_spend, 0.0) / cc.conversions
            WHEN coalesce(ts.total_spend, 0.0) > 0 THEN 0.0 END + 0.0 AS average_cac
FROM cc LEFT JOIN ts USING (channel)
