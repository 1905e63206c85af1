-- Each canonical ticker's last map row.
SELECT bloomberg_ticker, yahoo
FROM ticker_map
WHERE bloomberg_ticker IS NOT NULL
QUALIFY map_order = max(map_order) OVER (PARTITION BY bloomberg_ticker)
