WITH entries (lookup_name, lookup_key, value, map_order) AS (
    SELECT 'to_vendor', bloomberg_ticker, yahoo, map_order FROM ticker_map
    UNION ALL SELECT 'from_vendor', yahoo, bloomberg_ticker, map_order FROM ticker_map
    UNION ALL SELECT 'from_short', ticker, bloomberg_ticker, map_order FROM ticker_map
)
SELECT lookup_name, lookup_key, count(*) AS n_rows,
       count(DISTINCT value) + bool_or(value IS NULL)::INT AS n_values,
       last(value ORDER BY map_order) AS winner
FROM entries
WHERE lookup_key IS NOT NULL
GROUP BY lookup_name, lookup_key
HAVING n_values > 1
