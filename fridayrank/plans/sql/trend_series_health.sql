-- uses: search_terms_resolve, latest_readings
WITH weeks AS (
    SELECT *, row_number() OVER (PARTITION BY trend_topics ORDER BY week_start DESC) AS age
    FROM latest_readings
    WHERE week_start BETWEEN DATE '2020-06-08' AND DATE '2021-06-08'
)
SELECT ticker, trend_topics, count(week_start) AS n_weeks,
       count(week_start) - count(trend) AS null_weeks, count(*) FILTER (trend = 0) AS zero_weeks,
       max(week_start) AS last_week,
       CASE WHEN n_weeks = 0 THEN 'no_data'
            WHEN n_weeks < 13 THEN 'too_short'
            WHEN count(trend) FILTER (age <= 13) < 13 THEN 'incomplete'
            WHEN last_week < DATE '2021-06-06' THEN 'stale'
            WHEN 2 * zero_weeks > n_weeks THEN 'mostly_zero'
            ELSE 'ok' END AS health
FROM search_terms_resolve LEFT JOIN weeks USING (trend_topics)
GROUP BY ticker, trend_topics
