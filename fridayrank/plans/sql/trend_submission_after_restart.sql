-- uses: trend_ingest_resume, from_short
WITH weeks AS (
    SELECT ticker, trend_topics, week_start, if(trend = 0, 1, trend) AS trend
    FROM trend_ingest_resume
    WHERE week_start BETWEEN DATE '2020-06-08' AND DATE '2021-06-08'
),
means AS (
    SELECT *, if(count(trend) OVER w = 13, sum(trend) OVER w / 13, NULL) AS mean,
           week_start = max(week_start) OVER (PARTITION BY ticker, trend_topics) AS is_last
    FROM weeks
    WINDOW w AS (PARTITION BY ticker, trend_topics ORDER BY week_start ROWS 12 PRECEDING)
)
SELECT bloomberg_ticker AS ticker, strftime(week_start + 5, '%Y%m%d')::INT AS friday_date,
       if(is_last, 'live', 'validation') AS data_type,
       row_number() OVER (
           week ORDER BY (trend - mean) / mean, bloomberg_ticker, means.ticker, trend_topics)
           / count(*) OVER week AS signal
FROM means JOIN from_short USING (ticker)
WHERE mean <> 0 AND bloomberg_ticker IS NOT NULL
WINDOW week AS (PARTITION BY week_start)
