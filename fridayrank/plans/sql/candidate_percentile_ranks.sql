-- uses: ranked_candidates
SELECT DISTINCT model_name, friday_date, ticker, signal
FROM candidate_scores LEFT JOIN ranked_candidates USING (model_name, friday_date, ticker)
