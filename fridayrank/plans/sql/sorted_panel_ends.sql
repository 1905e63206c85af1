-- uses: latest_downloads
SELECT row_number() OVER (ORDER BY trade_date, yahoo) AS row_no, trade_date, yahoo,
       adj_close AS price
FROM latest_downloads
QUALIFY row_no <= 5 OR row_no > count(*) OVER () - 5
