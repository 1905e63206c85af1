-- uses: search_terms_resolve, attempts_made
WITH cached AS (
    SELECT DISTINCT ticker, trend_topics, week_start, trend
    FROM trend_cache
    WHERE run_date = DATE '2021-06-08'
),
fetched AS (
    SELECT ticker, trend_topics, unnest(points) AS point
    FROM search_terms_resolve JOIN attempts_made USING (trend_topics)
    WHERE error_text IS NULL AND ticker NOT IN (SELECT ticker FROM cached)
)
SELECT *, 'cache' AS origin FROM cached
UNION ALL
SELECT ticker, trend_topics, point.week_start, max(point.trend), 'fetched'
FROM fetched
WHERE point.week_start IS NOT NULL
GROUP BY ticker, trend_topics, point.week_start
