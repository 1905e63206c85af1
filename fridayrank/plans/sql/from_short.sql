-- Each short ticker's last map row.
SELECT ticker, bloomberg_ticker
FROM ticker_map
WHERE ticker IS NOT NULL
QUALIFY map_order = max(map_order) OVER (PARTITION BY ticker)
