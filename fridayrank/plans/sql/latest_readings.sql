-- Per topic and week, the latest-fetched search interest.
SELECT trend_topics, week_start, trend
FROM trends_raw
QUALIFY row_number() OVER (PARTITION BY trend_topics, week_start ORDER BY fetched_at DESC) = 1
