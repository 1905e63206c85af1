-- uses: training_set_build
WITH placed AS (
    SELECT feature, data_type, friday_date, target,
           row_number() OVER (
               PARTITION BY feature, data_type, friday_date ORDER BY value, ticker) AS place
    FROM training_set_build UNPIVOT (value FOR feature IN (COLUMNS('_lag_')))
    WHERE data_type IN ('train', 'validation')
),
scores AS (
    SELECT feature, data_type,
           if(min(target) < max(target), round(corr(place, target), 12), NULL) AS score
    FROM placed
    GROUP BY feature, data_type, friday_date
)
SELECT feature, data_type, count(*) AS n_eras, avg(score) AS mean_score,
       stddev_samp(score) AS std_score, count(*) FILTER (score > 0) / count(*) AS hit_rate
FROM scores
GROUP BY feature, data_type
