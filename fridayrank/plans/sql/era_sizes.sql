-- uses: price_feature_panel, complete_labelled_rows
WITH labels AS (
    SELECT DISTINCT ticker, friday_date,
           strptime(friday_date::VARCHAR, '%Y%m%d')::DATE AS trade_date
    FROM targets
)
SELECT l.friday_date, (isodow(trade_date) - 1)::INT AS weekday_no, count(*) AS label_rows,
       count(p.price) AS matched_rows, count(c.price) AS complete_rows,
       isodow(trade_date) = 5 AND count(c.price) > 200 AS kept
FROM labels l
LEFT JOIN price_feature_panel p USING (ticker, trade_date)
LEFT JOIN complete_labelled_rows c USING (ticker, trade_date)
GROUP BY l.friday_date, trade_date
