SELECT * FROM ({{capped_quotes}}) WHERE {{is_listed}}
