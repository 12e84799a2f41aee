SELECT DISTINCT symbol AS ticker FROM ({{ranked_symbols}}) WHERE rank <= 50
