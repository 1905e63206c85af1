-- uses: price_changes
WITH means AS (
    SELECT *, count(delta) OVER w AS n, sum(gain) OVER w / 14 AS up, sum(loss) OVER w / 14 AS down
    FROM price_changes
    WINDOW w AS (PARTITION BY yahoo ORDER BY trade_date ROWS 13 PRECEDING)
)
SELECT yahoo, trade_date, price,
       CASE WHEN n < 14 THEN NULL WHEN down > 0 THEN 100 - 100 / (1 + up / down)
            WHEN up > 0 THEN 100 END AS rsi
FROM means
