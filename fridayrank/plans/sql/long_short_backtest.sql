-- uses: candidate_percentile_ranks, to_vendor, friday_asof_prices
WITH positions AS (
    SELECT model_name, ranks.friday_date, signal > 0.8 AS is_long,
           sold.price / bought.price - 1 AS gain
    FROM candidate_percentile_ranks ranks
    JOIN to_vendor ON bloomberg_ticker = ticker
    JOIN friday_asof_prices bought
      ON bought.yahoo = to_vendor.yahoo AND bought.friday_date = ranks.friday_date
    JOIN friday_asof_prices sold
      ON sold.yahoo = bought.yahoo
     AND sold.trade_date + sold.age_days = bought.trade_date + bought.age_days + 7
    WHERE (signal > 0.8 OR signal <= 0.2) AND bought.price > 0 AND sold.price > 0
), weeks AS (
    SELECT model_name, friday_date,
           count(*) FILTER (is_long) AS n_long, count(*) FILTER (NOT is_long) AS n_short,
           avg(gain) FILTER (is_long) AS long_return,
           avg(gain) FILTER (NOT is_long) AS short_return,
           long_return - short_return AS spread_return
    FROM positions
    GROUP BY model_name, friday_date
    HAVING n_long > 0 AND n_short > 0
), running AS (
    SELECT *, sum(spread_return) OVER (PARTITION BY model_name ORDER BY friday_date)
        AS cumulative_return
    FROM weeks
)
SELECT *, greatest(0, max(cumulative_return) OVER (PARTITION BY model_name ORDER BY friday_date))
    - cumulative_return AS drawdown
FROM running
