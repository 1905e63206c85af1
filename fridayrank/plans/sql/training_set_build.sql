-- uses: complete_labelled_rows
SELECT *
FROM complete_labelled_rows
WHERE isodow(trade_date) = 5
QUALIFY count(*) OVER (PARTITION BY trade_date) > 200
