-- uses: latest_downloads
SELECT yahoo, trade_date, adj_close AS price,
       if(count(*) OVER w = 10, avg(adj_close) OVER w, NULL) AS sma_trailing,
       (sum(adj_close) OVER (PARTITION BY yahoo) + 10) / 10 AS sma_whole
FROM latest_downloads
WINDOW w AS (PARTITION BY yahoo ORDER BY trade_date ROWS 9 PRECEDING)
