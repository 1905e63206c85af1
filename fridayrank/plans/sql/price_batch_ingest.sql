-- uses: price_cells
SELECT yahoo, trade_date, adj_close, fetched_at
FROM price_cells
WHERE isfinite(adj_close)
  AND batch_id NOT IN (SELECT batch_id FROM prices_wide WHERE error_text IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY yahoo, trade_date ORDER BY fetched_at DESC, adj_close DESC) = 1
