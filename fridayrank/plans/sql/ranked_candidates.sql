-- The distinct finite predictions with their place and signal within model and date.
SELECT *, row_number() OVER (era ORDER BY raw_score, ticker) AS place, count(*) OVER era AS n,
       place / n AS signal
FROM (SELECT DISTINCT * FROM candidate_scores WHERE isfinite(raw_score))
WINDOW era AS (PARTITION BY model_name, friday_date)
