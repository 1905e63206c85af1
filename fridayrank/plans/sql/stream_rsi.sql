-- uses: price_rsi
SELECT * FROM price_rsi QUALIFY trade_date = max(trade_date) OVER (PARTITION BY yahoo)
