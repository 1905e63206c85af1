-- uses: price_snapshot_export, price_history_upsert
-- The feature panel in three editions: as is, with a moving average, and after the new download.
WITH sources AS (
    SELECT unnest(['whole', 'trailing']) AS edition, * FROM price_snapshot_export
    UNION ALL
    SELECT 'refreshed', trade_date, bloomberg_ticker, adj_close
    FROM price_history_upsert JOIN from_vendor USING (yahoo)
    WHERE trade_date >= DATE '2005-12-01' AND yahoo IN (SELECT yahoo FROM eligible_symbols)
),
changes AS (
    SELECT edition, ticker, trade_date, max(price) AS price,
           max(price) - lag(max(price)) OVER (PARTITION BY edition, ticker ORDER BY trade_date)
               AS delta
    FROM sources
    WHERE ticker IS NOT NULL
    GROUP BY edition, ticker, trade_date
),
sums AS (
    SELECT *, row_number() OVER series AS row_no,
           sum(greatest(delta, 0)) OVER (series ROWS 13 PRECEDING) / 14 AS up,
           sum(greatest(-delta, 0)) OVER (series ROWS 13 PRECEDING) / 14 AS down,
           sum(price) OVER (series ROWS 9 PRECEDING) AS last_ten,
           sum(price) OVER (PARTITION BY edition, ticker) AS total
    FROM changes
    WINDOW series AS (PARTITION BY edition, ticker ORDER BY trade_date)
),
indicators AS (
    SELECT edition, ticker, trade_date, price,
           CASE WHEN row_no < 15 THEN NULL WHEN down > 0 THEN 100 - 100 / (1 + up / down)
                WHEN up > 0 THEN 100 END AS rsi,
           CASE WHEN edition <> 'trailing' THEN (total + 10) / 10
                WHEN row_no >= 10 THEN last_ten / 10 END AS sma_10
    FROM sums
),
long AS (
    SELECT *, unnest(['rsi', 'sma_10']) AS indicator, unnest([rsi, sma_10]) AS value FROM indicators
),
days AS (
    SELECT edition, indicator, trade_date, list_sort(list(value)) AS sorted, count(*) - 1 AS m
    FROM long
    WHERE value IS NOT NULL
    GROUP BY edition, indicator, trade_date
    HAVING min(value) < max(value)
),
-- An edge is named exactly by the value below it and, if it lies between two, its fifths beyond.
edges AS (
    SELECT DISTINCT edition, indicator, trade_date, sorted[1] AS lowest,
           sorted[m * j // 5 + 1] AS below,
           if(sorted[m * j // 5 + 2] > below, m * j % 5, 0) AS fifths
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS j FROM days)
),
passed AS (
    SELECT *, if(below > lowest OR fifths > 0, 1, 0) * (below < value)::INT AS passes
    FROM long LEFT JOIN edges USING (edition, indicator, trade_date)
),
quintiles AS (
    SELECT edition, ticker, trade_date, price, rsi, sma_10,
           sum(passes) FILTER (indicator = 'rsi')::FLOAT AS rsi_quintile,
           sum(passes) FILTER (indicator = 'sma_10')::FLOAT AS sma_10_quintile
    FROM passed
    GROUP BY ALL
)
SELECT *,
       lag(rsi_quintile, 0) OVER series AS rsi_quintile_lag_0,
       lag(rsi_quintile, 1) OVER series AS rsi_quintile_lag_1,
       lag(rsi_quintile, 2) OVER series AS rsi_quintile_lag_2,
       lag(rsi_quintile, 3) OVER series AS rsi_quintile_lag_3,
       lag(rsi_quintile, 4) OVER series AS rsi_quintile_lag_4,
       lag(rsi_quintile, 5) OVER series AS rsi_quintile_lag_5,
       lag(sma_10_quintile, 0) OVER series AS sma_10_quintile_lag_0,
       lag(sma_10_quintile, 1) OVER series AS sma_10_quintile_lag_1,
       lag(sma_10_quintile, 2) OVER series AS sma_10_quintile_lag_2,
       lag(sma_10_quintile, 3) OVER series AS sma_10_quintile_lag_3,
       lag(sma_10_quintile, 4) OVER series AS sma_10_quintile_lag_4,
       lag(sma_10_quintile, 5) OVER series AS sma_10_quintile_lag_5
FROM quintiles
WINDOW series AS (PARTITION BY edition, ticker ORDER BY trade_date)
