-- uses: era_scores
SELECT model_name, data_type, friday_date, score,
       if(count(score) OVER last_ten = 10, avg(score) OVER last_ten, NULL) AS rolling_score,
       if(score IS NULL, NULL, sum(score) OVER so_far) AS cumulative_score
FROM era_scores
WINDOW so_far AS (PARTITION BY model_name, data_type ORDER BY friday_date),
       last_ten AS (PARTITION BY model_name, data_type ORDER BY friday_date ROWS 9 PRECEDING)
