-- uses: to_vendor
SELECT DISTINCT bloomberg_ticker, yahoo
FROM universe JOIN to_vendor USING (bloomberg_ticker)
WHERE yahoo IS NOT NULL
