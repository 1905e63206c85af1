-- uses: price_changes
WITH RECURSIVE series AS (
    SELECT yahoo, trade_date, gain, loss,
           row_number() OVER (PARTITION BY yahoo ORDER BY trade_date) AS row_no
    FROM price_changes
),
averages (yahoo, row_no, avg_gain, avg_loss) AS (
    SELECT yahoo, 15::BIGINT, sum(gain) / 14, sum(loss) / 14
    FROM series
    WHERE row_no <= 15
    GROUP BY yahoo
    UNION ALL
    SELECT s.yahoo, s.row_no, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM averages a JOIN series s ON s.yahoo = a.yahoo AND s.row_no = a.row_no + 1
)
SELECT yahoo, trade_date, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM series LEFT JOIN averages USING (yahoo, row_no)
