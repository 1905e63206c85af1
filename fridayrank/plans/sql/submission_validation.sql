WITH checked AS (
    SELECT model_name, friday_date, count(*) AS copies, isfinite(raw_score) IS NOT TRUE AS missing,
           NOT missing AND (raw_score <= 0 OR raw_score > 1) AS outside,
           ticker NOT IN (SELECT bloomberg_ticker FROM universe) AS stranger
    FROM candidate_scores
    GROUP BY model_name, friday_date, ticker, raw_score
)
SELECT model_name, friday_date, sum(copies)::BIGINT AS n_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (missing) AS missing_scores,
       count(*) FILTER (outside) AS out_of_range, count(*) FILTER (stranger) AS unknown_tickers,
       count(*) FILTER (NOT (missing OR outside OR stranger)) AS valid_rows,
       (SELECT count(DISTINCT bloomberg_ticker) FROM universe) - valid_rows AS uncovered_tickers
FROM checked
GROUP BY model_name, friday_date
