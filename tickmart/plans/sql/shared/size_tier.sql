CASE WHEN market_cap >= 200e9 THEN 'Mega Cap' WHEN market_cap >= 10e9 THEN 'Large Cap'
    WHEN market_cap >= 2e9 THEN 'Mid Cap' ELSE 'Small Cap' END
