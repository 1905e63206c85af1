-- uses: price_rsi
-- An edge is named exactly by the value below it and, if it lies between two, its fifths beyond.
WITH days AS (
    SELECT trade_date, list(rsi ORDER BY rsi) AS sorted, count(*) - 1 AS m
    FROM price_rsi
    WHERE rsi IS NOT NULL
    GROUP BY trade_date
    HAVING min(rsi) < max(rsi)
),
edges AS (
    SELECT DISTINCT trade_date, sorted[1] AS lowest, sorted[m * j // 5 + 1] AS below,
           if(sorted[m * j // 5 + 2] > below, m * j % 5, 0) AS fifths
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS j FROM days)
)
SELECT yahoo, trade_date, rsi,
       sum(if(below > lowest OR fifths > 0, 1, 0) * (below < rsi)::INT)::FLOAT AS rsi_quintile
FROM price_rsi LEFT JOIN edges USING (trade_date)
GROUP BY yahoo, trade_date, rsi
