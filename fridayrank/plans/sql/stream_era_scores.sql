-- uses: era_scores
SELECT * FROM era_scores
