-- uses: price_feature_panel, trailing_feature_panel
WITH counts AS (
    SELECT year(trade_date)::INT AS trade_year, w.sma_10_quintile::INT AS whole_quintile,
           t.sma_10_quintile::INT AS trailing_quintile, count(*) AS n_rows,
           count(DISTINCT ticker) AS n_tickers
    FROM price_feature_panel w JOIN trailing_feature_panel t USING (ticker, trade_date)
    WHERE w.sma_10_quintile IS NOT NULL AND t.sma_10_quintile IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY trade_year) AS row_share FROM counts
