WITH series AS ({{price_series}})
{{moving_averages}}
