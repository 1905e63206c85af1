-- uses: price_rsi
WITH fridays AS (SELECT yahoo, trade_date, rsi FROM price_rsi WHERE isodow(trade_date) = 5),
known AS (
    SELECT f.yahoo, f.trade_date, p.trade_date AS day, arg_max(adj_close, fetched_at) AS price
    FROM fridays f JOIN prices_raw p ON p.yahoo = f.yahoo AND p.trade_date <= f.trade_date
    WHERE isfinite(adj_close) AND epoch_us(fetched_at) < epoch_us((f.trade_date + 2)::TIMESTAMP)
    GROUP BY ALL
),
changes AS (
    SELECT *, price - lead(price) OVER w AS delta
    FROM known
    WINDOW w AS (PARTITION BY yahoo, trade_date ORDER BY day DESC)
    QUALIFY row_number() OVER w <= 14
),
means AS (
    SELECT yahoo, trade_date, max(price) FILTER (day = trade_date) AS price_known,
           count(delta) AS n, sum(greatest(delta, 0)) / 14 AS up,
           sum(greatest(-delta, 0)) / 14 AS down
    FROM changes
    GROUP BY yahoo, trade_date
)
SELECT yahoo, trade_date, price_known,
       CASE WHEN price_known IS NULL OR n < 14 THEN NULL
            WHEN down > 0 THEN 100 - 100 / (1 + up / down) WHEN up > 0 THEN 100 END AS rsi_known,
       rsi AS rsi_final
FROM fridays LEFT JOIN means USING (yahoo, trade_date)
