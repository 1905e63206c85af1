-- uses: ranked_candidates
WITH previous AS (
    SELECT model_name, ticker, signal AS earlier,
           strftime(strptime(friday_date::VARCHAR, '%Y%m%d')::DATE + 7, '%Y%m%d')::INT
               AS friday_date
    FROM ranked_candidates
)
SELECT model_name, friday_date, count(signal) AS n_tickers, count(signal - earlier) AS n_common,
       count(*) - count(signal) AS n_dropped, avg(abs(signal - earlier)) AS mean_abs_change
FROM ranked_candidates FULL JOIN previous USING (model_name, friday_date, ticker)
GROUP BY model_name, friday_date
HAVING count(signal) > 0
