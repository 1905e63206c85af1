-- uses: ranked_series
SELECT ticker, friday_date, data_type, signal FROM ranked_series WHERE lookback = 13
