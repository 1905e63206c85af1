-- uses: price_snapshot_export
SELECT * FROM price_snapshot_export WHERE trade_date IN (DATE '2005-12-01', DATE '2021-06-04')
