-- uses: latest_downloads
WITH paired AS (
    SELECT yahoo, trade_date, adj_close AS price,
           lag(adj_close) OVER (PARTITION BY yahoo ORDER BY trade_date) AS previous
    FROM latest_downloads
)
SELECT yahoo, trade_date, price, price - previous AS delta,
       (abs(delta) + delta) / 2 AS gain,
       (abs(delta) - delta) / 2 AS loss,
       if(previous > 0, delta / previous, NULL) AS day_return
FROM paired
