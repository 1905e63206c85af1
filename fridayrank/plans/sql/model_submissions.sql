-- Each outside model's validation and live rows, ranked together per date.
WITH scores AS (
    SELECT DISTINCT * FROM candidate_scores WHERE isfinite(raw_score)
),
submitted AS (
    SELECT *, 'validation' AS data_type
    FROM scores SEMI JOIN (FROM targets WHERE data_type = 'validation') USING (ticker, friday_date)
    UNION ALL
    SELECT *, 'live' FROM scores WHERE friday_date = 20210604
)
SELECT model_name, ticker, friday_date, data_type,
       row_number() OVER (era ORDER BY raw_score, ticker, data_type DESC) / count(*) OVER era
           AS signal
FROM submitted
WINDOW era AS (PARTITION BY model_name, friday_date)
