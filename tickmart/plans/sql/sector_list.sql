SELECT sector FROM dim_company GROUP BY sector HAVING bool_or(is_current)
