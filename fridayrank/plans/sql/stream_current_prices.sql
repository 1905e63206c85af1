SELECT yahoo, trade_date, arg_max(adj_close, fetched_at) AS adj_close,
       max(fetched_at) AS fetched_at, min(fetched_at) AS first_fetched_at
FROM prices_raw
WHERE isfinite(adj_close)
GROUP BY yahoo, trade_date
