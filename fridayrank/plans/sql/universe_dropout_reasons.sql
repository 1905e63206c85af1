-- uses: to_vendor, from_vendor, price_feature_panel, live_feature_slice
WITH histories AS (
    SELECT ticker, max(trade_date) AS last_date,
           bool_or(trade_date = DATE '2021-06-04') AS has_friday
    FROM price_feature_panel
    GROUP BY ticker
)
SELECT DISTINCT u.bloomberg_ticker, v.yahoo,
       CASE WHEN u.bloomberg_ticker IN (SELECT ticker FROM live_feature_slice) THEN 'live'
            WHEN v.bloomberg_ticker IS NULL THEN 'unmapped'
            WHEN v.yahoo IS NULL THEN 'no_symbol'
            WHEN back.bloomberg_ticker IS DISTINCT FROM u.bloomberg_ticker THEN 'reassigned'
            WHEN last_date IS NULL THEN 'no_prices'
            WHEN NOT has_friday THEN 'no_friday_price'
            ELSE 'incomplete_features' END AS outcome,
       last_date
FROM universe u
LEFT JOIN to_vendor v ON v.bloomberg_ticker = u.bloomberg_ticker
LEFT JOIN from_vendor back ON back.yahoo = v.yahoo
LEFT JOIN histories h ON h.ticker = u.bloomberg_ticker
