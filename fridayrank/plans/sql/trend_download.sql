-- uses: trend_ingest_resume, trend_fetch_outcomes, attempts_made
-- A live download from a service that replays the recorded responses, and then has no answer.
SELECT series.*, if(origin = 'cache', 0, attempts)::INT AS attempts, NULL::VARCHAR AS error_text
FROM trend_ingest_resume series LEFT JOIN trend_fetch_outcomes USING (ticker, trend_topics)
WHERE week_start BETWEEN DATE '2020-06-08' AND DATE '2021-06-08'
UNION ALL
SELECT ticker, trend_topics, NULL, NULL, outcome, attempts, coalesce(error_text, 'no answer')
FROM trend_fetch_outcomes LEFT JOIN (FROM attempts_made WHERE attempt = 5) USING (trend_topics)
WHERE outcome = 'exhausted'
