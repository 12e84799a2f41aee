-- The dimension after nightly loads of `bases` and `accepted` changes, with the night that added each new version.
WITH events AS (
    SELECT ticker, known_from AS night, false AS is_change, effective_date AS day, line_id AS turn
    FROM bases WHERE line_id IS NOT NULL
    UNION ALL
    SELECT ticker, night, true, changed_on, min(change_id) FROM accepted GROUP BY ticker, night, changed_on
), numbered AS (
    SELECT *, (SELECT coalesce(max(company_key), 0) FROM dim_company)
        + row_number() OVER (ORDER BY night, is_change, day, turn) AS new_key
    FROM events
), in_force AS (
    SELECT new_key, field_name, new_value
    FROM numbered JOIN accepted USING (ticker)
    WHERE is_change AND accepted.night <= numbered.night AND changed_on <= day
    QUALIFY row_number() OVER (
        PARTITION BY new_key, field_name ORDER BY accepted.night DESC, changed_on DESC, change_id DESC) = 1
), settings AS (
    SELECT new_key, map_from_entries(list((field_name, [new_value]))) AS new FROM in_force GROUP BY new_key
)
SELECT new_key AS company_key, ticker,
    coalesce(new['CompanyName'], [company_name])[1] AS company_name,
    coalesce(new['Sector'], [sector])[1] AS sector,
    coalesce(new['Industry'], [industry])[1] AS industry,
    coalesce(new['CEO'], [ceo])[1] AS ceo,
    founded,
    coalesce(new['Headquarters'], [headquarters])[1] AS headquarters,
    employees,
    coalesce(new['MarketCapTier'], [market_cap_tier])[1] AS market_cap_tier,
    day AS effective_date,
    lead(day) OVER history AS expiry_date,
    lead(day) OVER history IS NULL AS is_current,
    night
FROM numbered JOIN bases USING (ticker) LEFT JOIN settings USING (new_key)
WINDOW history AS (PARTITION BY ticker ORDER BY new_key)
UNION ALL
SELECT old.* REPLACE (coalesce(start, expiry_date) AS expiry_date, is_current AND start IS NULL AS is_current), NULL
FROM dim_company old
LEFT JOIN (SELECT ticker, min(changed_on) AS start FROM accepted GROUP BY ticker) changed
    ON changed.ticker = old.ticker AND is_current
