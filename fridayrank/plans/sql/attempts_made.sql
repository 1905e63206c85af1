-- Each topic's recorded responses up to its first success, five at most.
WITH offered AS (
    SELECT *,
           row_number() OVER (PARTITION BY trend_topics ORDER BY fetched_at, response_id) AS attempt
    FROM trend_responses
)
SELECT trend_topics, attempt, points, error_text
FROM offered
QUALIFY attempt <= least(
    5, min(attempt) FILTER (error_text IS NULL) OVER (PARTITION BY trend_topics))
