-- uses: latest_downloads
WITH carried AS (SELECT *, unnest(range(15))::INT AS age_days FROM latest_downloads)
SELECT yahoo, strftime(trade_date + age_days, '%Y%m%d')::INT AS friday_date, trade_date,
       adj_close AS price, age_days
FROM carried
WHERE isodow(trade_date + age_days) = 5 AND trade_date + age_days <= DATE '2021-06-04'
QUALIFY age_days = min(age_days) OVER (PARTITION BY yahoo, trade_date + age_days)
