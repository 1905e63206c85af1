-- uses: eligible_symbols, price_snapshot_export, training_set_build, live_feature_slice
SELECT 'universe_rows' AS stage, count(*) AS n FROM universe
UNION ALL SELECT 'map_rows', count(*) FROM ticker_map
UNION ALL SELECT 'mapped_tickers', count(*) FROM eligible_symbols
UNION ALL
SELECT 'tickers_with_prices', count(*) FROM (SELECT DISTINCT ticker FROM price_snapshot_export)
UNION ALL SELECT 'eras', count(DISTINCT trade_date) FROM training_set_build
UNION ALL SELECT 'live_rows', count(*) FROM live_feature_slice
