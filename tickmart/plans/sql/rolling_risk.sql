SELECT ticker, date_key,
    if(count(close_return) OVER recent = 20, stddev_samp(close_return) OVER recent * sqrt(252), NULL) AS volatility_20,
    max(close_price) OVER past_year AS high_52w,
    min(close_price) OVER past_year AS low_52w
FROM ({{close_returns}})
WINDOW recent AS (PARTITION BY ticker ORDER BY date_key ROWS 19 PRECEDING),
    past_year AS (PARTITION BY ticker ORDER BY full_date RANGE INTERVAL 364 DAYS PRECEDING)
