-- uses: ranked_series
SELECT short_ticker, trend_topics, ticker, friday_date, deviation, signal
FROM ranked_series
WHERE lookback = 13
QUALIFY friday_date = max(friday_date) OVER ()
