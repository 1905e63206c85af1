-- uses: search_terms_resolve, attempts_made
WITH topics AS (
    SELECT trend_topics,
           max(attempt) FILTER (error_text IS NULL) AS success,
           max(list_unique([p.week_start FOR p IN points])) FILTER (error_text IS NULL) AS weeks,
           arg_max(error_text, attempt) FILTER (error_text IS NOT NULL) AS last_error
    FROM attempts_made
    GROUP BY trend_topics
),
terms AS (
    SELECT *, ticker IN (SELECT ticker FROM trend_cache WHERE run_date = DATE '2021-06-08')
                  AS cached
    FROM search_terms_resolve
)
SELECT ticker, trend_topics,
       CASE WHEN cached THEN 'cached' WHEN success IS NULL THEN 'exhausted'
            WHEN weeks > 0 THEN 'fetched' ELSE 'empty' END AS outcome,
       if(cached, 0, coalesce(success, 5))::INT AS attempts,
       if(cached, 0, coalesce(weeks, 0))::INT AS n_weeks,
       if(cached, NULL, last_error) AS last_error
FROM terms LEFT JOIN topics USING (trend_topics)
