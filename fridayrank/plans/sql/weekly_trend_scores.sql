-- uses: ranked_series, finite_labels
-- Each lookback's score per labelled week.
WITH placed AS (
    SELECT lookback, friday_date, target,
           row_number() OVER (PARTITION BY lookback, friday_date ORDER BY signal) AS place
    FROM ranked_series JOIN finite_labels USING (ticker, friday_date)
)
SELECT lookback, friday_date, count(*) AS n_rows,
       if(min(target) < max(target), round(corr(place, target), 12) + 0, NULL) AS score
FROM placed
GROUP BY lookback, friday_date
