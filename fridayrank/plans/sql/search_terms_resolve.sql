-- uses: from_short
SELECT DISTINCT ticker, trend_topics, bloomberg_ticker
FROM trend_search_list JOIN from_short USING (ticker)
WHERE trend_topics IS NOT NULL
  AND (search_word IS NULL
       OR search_word NOT IN (SELECT search_word FROM search_denylist UNION SELECT 'NASDAQ:CZR'))
