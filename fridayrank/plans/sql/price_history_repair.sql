-- uses: latest_downloads, price_restatements
WITH scaled_prices AS (
    SELECT p.yahoo, trade_date, adj_close, adj_close * coalesce(product(factor), 1) AS scaled,
           count(factor) AS n_factors
    FROM latest_downloads p
    LEFT JOIN price_restatements r
        ON r.yahoo = p.yahoo AND r.fetched_at > p.fetched_at AND r.last_date >= p.trade_date
    GROUP BY p.yahoo, trade_date, adj_close
),
surroundings AS (
    SELECT yahoo, trade_date, list(scaled) OVER (
        PARTITION BY yahoo ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) AS nearby
    FROM scaled_prices
    WHERE adj_close > 0
),
judged AS (
    SELECT *, list_sort(nearby)[(len(nearby) + 1) // 2] AS local_median,
           CASE WHEN adj_close <= 0 THEN 'nonpositive'
                WHEN scaled > 10 * local_median OR local_median > 10 * scaled THEN 'spike'
                WHEN n_factors > 0 THEN 'rescaled'
                ELSE 'ok' END AS verdict
    FROM scaled_prices LEFT JOIN surroundings USING (yahoo, trade_date)
)
SELECT yahoo, trade_date, adj_close, local_median, verdict,
       last_value(CASE WHEN verdict IN ('ok', 'rescaled') THEN scaled END IGNORE NULLS)
           OVER (PARTITION BY yahoo ORDER BY trade_date) AS clean_price
FROM judged
