WITH downloads AS (SELECT *, count(*) AS copies FROM prices_raw GROUP BY ALL),
symbols AS (
    SELECT yahoo, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS repeated_rows,
           count(*) FILTER (isfinite(adj_close) IS NOT TRUE) AS missing_rows
    FROM downloads
    GROUP BY yahoo
),
days AS (
    SELECT yahoo, trade_date, count(DISTINCT adj_close) AS n_prices,
           make_timestamp(epoch_us(min(fetched_at)))::DATE - trade_date AS delay,
           arg_max(adj_close, fetched_at) AS price,
           trade_date - lag(trade_date) OVER (PARTITION BY yahoo ORDER BY trade_date) AS gap
    FROM downloads
    WHERE isfinite(adj_close)
    GROUP BY yahoo, trade_date
)
SELECT yahoo, n_rows, repeated_rows, missing_rows, count(trade_date) AS n_dates,
       count(*) FILTER (n_prices > 1) AS revised_dates,
       count(*) FILTER (delay > 3) AS late_dates,
       count(*) FILTER (price <= 0) AS nonpositive_dates,
       max(gap)::INT AS longest_gap_days
FROM symbols LEFT JOIN days USING (yahoo)
GROUP BY yahoo, n_rows, repeated_rows, missing_rows
