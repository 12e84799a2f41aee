-- The lines of the universe that have a symbol, largest market cap first.
SELECT row_number() OVER (ORDER BY cap DESC, symbol, line_id) AS rank, symbol, cap
FROM (SELECT *, market_cap AS text, {{lenient_double}} AS cap FROM ticker_universe WHERE symbol != '')
