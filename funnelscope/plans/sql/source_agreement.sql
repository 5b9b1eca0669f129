-- Pairs of tracked and surveyed acquisition channels, with shares and the ratio to chance.
WITH pairs AS (
  SELECT attribution_technical AS technical, attribution_survey AS survey,
    count(*) AS subscribers, count(*) FILTER (WHERE "current_sub_TF") AS n_current
  FROM subscribers
  WHERE attribution_technical IS NOT NULL AND attribution_survey IS NOT NULL
  GROUP BY 1, 2
)
SELECT technical, survey, subscribers, n_current,
  subscribers / sum(subscribers) OVER (PARTITION BY technical) AS technical_share,
  subscribers / sum(subscribers) OVER (PARTITION BY survey) AS survey_share,
  subscribers * sum(subscribers) OVER ()
    / (sum(subscribers) OVER (PARTITION BY technical) * sum(subscribers) OVER (PARTITION BY survey)) AS ratio
FROM pairs
