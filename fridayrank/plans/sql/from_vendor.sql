-- Each vendor symbol's last map row.
SELECT yahoo, bloomberg_ticker
FROM ticker_map
WHERE yahoo IS NOT NULL
QUALIFY map_order = max(map_order) OVER (PARTITION BY yahoo)
