-- uses: weekly_trend_scores
SELECT friday_date, n_rows, score,
       if(score IS NULL, NULL, sum(score) OVER (ORDER BY friday_date)) AS cumulative_score
FROM weekly_trend_scores
WHERE lookback = 13
