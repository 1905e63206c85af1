-- uses: latest_downloads, eligible_symbols, from_vendor
SELECT trade_date, bloomberg_ticker AS ticker, adj_close AS price
FROM latest_downloads JOIN from_vendor USING (yahoo)
WHERE trade_date >= DATE '2005-12-01' AND yahoo IN (SELECT yahoo FROM eligible_symbols)
