-- uses: search_terms_resolve, latest_readings
-- Every series' weekly deviation and signal, for means over 4, 8, 13 and 26 weeks.
WITH weeks AS (
    SELECT unnest([4, 8, 13, 26]) AS lookback, bloomberg_ticker AS ticker,
           terms.ticker AS short_ticker, trend_topics, week_start, if(trend = 0, 1, trend) AS trend
    FROM search_terms_resolve terms JOIN latest_readings USING (trend_topics)
    WHERE week_start BETWEEN DATE '2020-06-08' AND DATE '2021-06-08'
),
means AS (
    SELECT *, if(count(trend) OVER w = lookback, sum(trend) OVER w / lookback, NULL) AS mean,
           week_start = max(week_start) OVER (PARTITION BY short_ticker, trend_topics) AS is_last
    FROM weeks
    WINDOW w AS (PARTITION BY lookback, short_ticker, trend_topics
                 ORDER BY week_start ROWS lookback - 1 PRECEDING)
)
SELECT lookback, short_ticker, trend_topics, ticker,
       strftime(week_start + 5, '%Y%m%d')::INT AS friday_date,
       if(is_last, 'live', 'validation') AS data_type,
       (trend - mean) / mean AS deviation,
       row_number() OVER (week ORDER BY (trend - mean) / mean, ticker, short_ticker, trend_topics)
           / count(*) OVER week AS signal
FROM means
WHERE mean <> 0 AND ticker IS NOT NULL
WINDOW week AS (PARTITION BY lookback, week_start)
