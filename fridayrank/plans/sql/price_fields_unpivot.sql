-- uses: price_cells
SELECT DISTINCT batch_id, trade_date, yahoo, field_name, field_value
FROM price_cells
UNPIVOT (field_value FOR field_name IN (adj_close, close_px, high_px, low_px, open_px, volume))
WHERE isfinite(field_value)
