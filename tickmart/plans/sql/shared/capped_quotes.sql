-- The quote lines with the market cap of their ticker's first usable overview.
SELECT quotes.* EXCLUDE (daily_return), coalesce(cap, 0) AS market_cap, daily_return
FROM ({{payload_quotes}}) quotes
LEFT JOIN (SELECT ticker, arg_min(market_cap, payload_id) AS cap FROM ({{overviews}}) GROUP BY ticker) USING (ticker)
