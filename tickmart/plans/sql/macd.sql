WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, date_key, close_price::DOUBLE AS close,
        row_number() OVER (PARTITION BY ticker ORDER BY date_key) AS place
    FROM ({{price_series}})
), smoothed(place, ticker, date_key, ema_12, ema_26, signal) AS (
    SELECT place, ticker, date_key, close, close, 0::DOUBLE FROM closes WHERE place = 1
    UNION ALL
    SELECT next.place, next.ticker, next.date_key,
        ema_12 + 2 / 13 * (close - ema_12) AS fast,
        ema_26 + 2 / 27 * (close - ema_26) AS slow,
        signal + 2 / 10 * (fast - slow - signal)
    FROM smoothed JOIN closes next ON next.ticker = smoothed.ticker AND next.place = smoothed.place + 1
)
SELECT ticker, date_key, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM smoothed
