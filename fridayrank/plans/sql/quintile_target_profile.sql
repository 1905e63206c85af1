-- uses: training_set_build
SELECT data_type, rsi_quintile::INT AS rsi_quintile, sma_10_quintile::INT AS sma_10_quintile,
       count(*) AS n_rows, count(DISTINCT trade_date) AS n_eras,
       count(DISTINCT ticker) AS n_tickers, avg(target) AS mean_target
FROM training_set_build
WHERE data_type IN ('train', 'validation')
GROUP BY ALL
