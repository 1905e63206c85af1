-- uses: ranked_candidates, finite_labels
WITH sides AS (
    SELECT model_name, friday_date, unnest(['bottom', 'top']) AS side,
           unnest([place, n + 1 - place])::INT AS place, ticker, raw_score
    FROM ranked_candidates
)
SELECT sides.*, target
FROM sides LEFT JOIN finite_labels USING (ticker, friday_date)
WHERE place <= 10
