-- uses: ranked_series, weekly_trend_scores
SELECT l.lookback,
       (SELECT count(*) FROM ranked_series r WHERE r.lookback = l.lookback) AS n_signals,
       count(friday_date) AS n_eras, avg(score) AS mean_score, stddev_samp(score) AS std_score,
       count(*) FILTER (score > 0) / nullif(count(friday_date), 0) AS hit_rate
FROM (VALUES (4), (8), (13), (26)) l (lookback) LEFT JOIN weekly_trend_scores USING (lookback)
GROUP BY l.lookback
