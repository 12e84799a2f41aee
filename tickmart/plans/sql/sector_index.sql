SELECT sector, date_key, count(*) AS members, sum(close_return * weight) / sum(weight) AS index_return,
    100 * product(1 + index_return) OVER (PARTITION BY sector ORDER BY date_key) AS index_level
FROM ({{close_returns}})
WHERE close_return IS NOT NULL AND weight > 0
GROUP BY sector, date_key
