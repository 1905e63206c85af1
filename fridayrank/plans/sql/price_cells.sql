-- The cells of the vendor's answers that have a date and a symbol.
SELECT batch_id, trade_date, fetched_at, cell.*
FROM (SELECT batch_id, trade_date, fetched_at, unnest(cells) AS cell FROM prices_wide)
WHERE trade_date IS NOT NULL AND cell.yahoo IS NOT NULL
