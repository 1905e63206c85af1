-- uses: price_snapshot_export, finite_labels
WITH changes AS (
    SELECT ticker, trade_date,
           max(price) - lag(max(price)) OVER (PARTITION BY ticker ORDER BY trade_date) AS delta
    FROM price_snapshot_export
    GROUP BY ticker, trade_date
),
means AS (
    SELECT *, count(delta) OVER w AS n, sum(greatest(delta, 0)) OVER w / lookback AS up,
           sum(greatest(-delta, 0)) OVER w / lookback AS down
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS lookback FROM changes)
    WINDOW w AS (PARTITION BY lookback, ticker ORDER BY trade_date ROWS lookback - 1 PRECEDING)
),
indexes AS (
    SELECT lookback, ticker, strftime(trade_date, '%Y%m%d')::INT AS friday_date,
           if(down > 0, 100 - 100 / (1 + up / down), 100) AS rsi
    FROM means
    WHERE isodow(trade_date) = 5 AND n = lookback AND up + down > 0
),
placed AS (
    SELECT *, row_number() OVER (
                  PARTITION BY lookback, data_type, friday_date ORDER BY rsi, ticker) AS place
    FROM indexes JOIN finite_labels USING (ticker, friday_date)
    WHERE data_type IN ('train', 'validation')
)
SELECT lookback, data_type, friday_date, count(*) AS n_rows,
       if(min(target) < max(target), round(corr(place, target), 12) + 0, NULL) AS score
FROM placed
GROUP BY lookback, data_type, friday_date
HAVING count(*) > 200
