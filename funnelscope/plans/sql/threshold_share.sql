-- Counts and shares of subscribers on each side of four cut-offs.
SELECT 'age < 100' AS rule, count(*) FILTER (WHERE age < 100) AS n_true,
       count(*) FILTER (WHERE age >= 100) AS n_false,
       (count(*) FILTER (WHERE age < 100)) / nullif(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)), 0) AS share_true
FROM subscribers
UNION ALL SELECT 'monthly_price > 4', count(*) FILTER (WHERE monthly_price > 4), count(*) FILTER (WHERE NOT coalesce(monthly_price > 4, false)),
       (count(*) FILTER (WHERE monthly_price > 4)) / count(*) FROM subscribers
UNION ALL SELECT 'discount_price > 4', count(*) FILTER (WHERE discount_price > 4), count(*) FILTER (WHERE NOT coalesce(discount_price > 4, false)),
       (count(*) FILTER (WHERE discount_price > 4)) / count(*) FROM subscribers
UNION ALL SELECT 'join_fee > 0', count(*) FILTER (WHERE join_fee > 0), count(*) FILTER (WHERE NOT coalesce(join_fee > 0, false)),
       (count(*) FILTER (WHERE join_fee > 0)) / count(*) FROM subscribers
