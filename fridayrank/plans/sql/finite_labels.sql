-- The distinct labels that have a target.
SELECT DISTINCT ticker, friday_date, data_type, target
FROM targets
WHERE isfinite(target)
