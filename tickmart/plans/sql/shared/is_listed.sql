ticker IN (SELECT symbol FROM ticker_universe WHERE symbol != '')
