WITH ratios AS (
    SELECT yahoo, fetched_at, trade_date,
           adj_close / lag(adj_close) OVER (PARTITION BY yahoo, trade_date ORDER BY fetched_at)
               AS ratio
    FROM (SELECT DISTINCT * FROM prices_raw WHERE isfinite(adj_close) AND adj_close > 0)
    QUALIFY ratio IS NOT NULL
),
factors AS (
    SELECT yahoo, fetched_at, list(ratio ORDER BY ratio)[(count(*) + 1) // 2] AS factor,
           count(*) AS n_compared
    FROM ratios
    GROUP BY yahoo, fetched_at
)
SELECT yahoo, fetched_at, factor, n_compared, count(*) AS n_agreeing,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ratios JOIN factors USING (yahoo, fetched_at)
WHERE abs(ratio / factor - 1) <= 1e-3 AND abs(factor - 1) > 1e-3
GROUP BY yahoo, fetched_at, factor, n_compared
HAVING n_agreeing >= 5
