-- uses: latest_readings
WITH weeks AS (SELECT * REPLACE (if(trend = 0, 1, trend) AS trend) FROM latest_readings)
SELECT trend_topics, week_start, trend,
       if(count(trend) OVER w = 13, sum(trend) OVER w / 13, NULL) AS trend_mean,
       (trend - trend_mean) / nullif(trend_mean, 0) AS deviation
FROM weeks
WINDOW w AS (PARTITION BY trend_topics ORDER BY week_start ROWS 12 PRECEDING)
