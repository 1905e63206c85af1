-- uses: era_scores
SELECT model_name, data_type, count(*) AS n_eras, avg(score) AS mean_score,
       median(score) AS median_score, stddev_samp(score) AS std_score,
       mean_score / nullif(std_score, 0) AS mean_sharpe,
       median_score / nullif(std_score, 0) AS median_sharpe,
       count(*) FILTER (score > 0) / count(*) AS hit_rate
FROM era_scores
GROUP BY model_name, data_type
