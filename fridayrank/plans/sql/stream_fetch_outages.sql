WITH failed AS (
    SELECT split_part(error_text, ':', 1) AS error_kind, trend_topics, fetched_at,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
               PARTITION BY error_kind ORDER BY fetched_at) AS gap
    FROM trend_responses
    WHERE error_text IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (
                  PARTITION BY error_kind ORDER BY fetched_at) AS outage_no
    FROM failed
)
SELECT error_kind, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) AS n_failures, count(DISTINCT trend_topics) AS n_topics
FROM numbered
GROUP BY error_kind, outage_no
