-- The quote lines of the daily payloads.
WITH bodies AS (
    SELECT payload_id, ticker,
        [line FOR line IN string_split(body, chr(10)) IF line != '' AND NOT starts_with(line, chr(13))][2:] AS lines
    FROM api_payloads
    WHERE endpoint = 'daily'
), lines AS (
    SELECT payload_id, ticker, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no, ',' AS separator
    FROM bodies
), split AS (
    SELECT *, [trim(field, ' ' || chr(9) || chr(13)) FOR field IN {{fields}}] AS fields FROM lines
), numbers AS (
    SELECT *, [{{lenient_double}} FOR text IN fields] AS prices, [{{lenient_long}} FOR text IN fields] AS counts
    FROM split
    WHERE len(fields) >= 5
)
-- A running count, because DuckDB loses the sign of a zero when it optimises a filter on row_number.
SELECT payload_id, count(*) OVER (PARTITION BY payload_id ORDER BY line_no) AS position, ticker,
    fields[1] AS trade_date, prices[2] AS open_price, prices[3] AS high_price, prices[4] AS low_price,
    prices[5] AS close_price, coalesce(counts[6], 0) AS volume,
    if(open_price > 0, (close_price - open_price) / open_price, 0) AS daily_return
FROM numbers
