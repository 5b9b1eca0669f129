-- One spend row per (source table, tier, channel entry) of both spend tables.
SELECT 'journey_spend' AS source, CAST(regexp_extract(tier, '(\d+)', 1) AS INTEGER) AS tier,
       e.key AS channel, CAST(e.value AS DOUBLE) AS spend
FROM journey_spend,
     LATERAL (SELECT unnest(map_entries(json_transform(replace(spend, '''', '"'), '"MAP(VARCHAR, DOUBLE)"'))) AS e)
UNION ALL
SELECT 'tier_spend', CAST(regexp_extract(tier, '(\d+)', 1) AS INTEGER), e.key, CAST(e.value AS DOUBLE)
FROM tier_spend,
     LATERAL (SELECT unnest(map_entries(json_transform(replace(spend, '''', '"'), '"MAP(VARCHAR, DOUBLE)"'))) AS e)
