-- uses: ranked_candidates
SELECT a.model_name AS model_a, b.model_name AS model_b, friday_date, count(*) AS n_common,
       if(count(*) > 1, round(corr(a.signal, b.signal), 12) + 0, NULL) AS correlation
FROM ranked_candidates a JOIN ranked_candidates b USING (friday_date, ticker)
WHERE a.model_name < b.model_name
GROUP BY a.model_name, b.model_name, friday_date
