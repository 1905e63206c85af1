-- uses: latest_downloads
SELECT yahoo, row_number() OVER (PARTITION BY yahoo ORDER BY trade_date DESC)::INT AS recency,
       trade_date, adj_close AS price
FROM latest_downloads
QUALIFY recency <= 5
