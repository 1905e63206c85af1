-- uses: price_feature_panel
SELECT ticker, 20210604 AS friday_date, 'live' AS data_type, COLUMNS('_lag_')
FROM price_feature_panel
WHERE trade_date = DATE '2021-06-04' AND COLUMNS('_lag_') IS NOT NULL
