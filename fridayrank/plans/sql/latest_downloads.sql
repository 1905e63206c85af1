-- Per symbol and date, the latest-fetched finite price.
SELECT yahoo, trade_date, adj_close, fetched_at
FROM prices_raw
WHERE isfinite(adj_close)
QUALIFY row_number() OVER (PARTITION BY yahoo, trade_date ORDER BY fetched_at DESC) = 1
