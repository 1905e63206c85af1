-- uses: price_feature_panel, finite_labels
-- The panel rows that have a label and no missing value.
WITH matched AS (
    SELECT p.*, friday_date, data_type, target
    FROM price_feature_panel p
    JOIN finite_labels l
        ON l.ticker = p.ticker AND friday_date = strftime(trade_date, '%Y%m%d')::INT
)
SELECT * FROM matched WHERE COLUMNS(*) IS NOT NULL
