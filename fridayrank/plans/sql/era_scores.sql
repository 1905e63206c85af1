-- uses: ranked_candidates, finite_labels
WITH pairs AS (
    SELECT model_name, data_type, friday_date, target,
           row_number() OVER (
               PARTITION BY model_name, data_type, friday_date ORDER BY signal) AS place
    FROM ranked_candidates JOIN finite_labels USING (ticker, friday_date)
    WHERE data_type IN ('train', 'validation')
)
SELECT model_name, data_type, friday_date, count(*) AS n_rows,
       if(min(target) < max(target), round(corr(place, target), 12) + 0, NULL) AS score
FROM pairs
GROUP BY model_name, data_type, friday_date
