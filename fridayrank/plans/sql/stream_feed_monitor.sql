WITH downloads AS (SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM prices_raw)
SELECT to_timestamp(epoch(date_trunc('hour', utc))) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (isfinite(adj_close) IS NOT TRUE) AS missing_rows,
       count(*) FILTER (utc::DATE - trade_date > 3) AS late_rows,
       min(trade_date) AS oldest_date, max(trade_date) AS newest_date
FROM downloads
GROUP BY hour_start
