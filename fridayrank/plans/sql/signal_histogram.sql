-- uses: ranked_candidates
WITH scores AS (
    SELECT model_name, 'validation' AS data_type, 30 AS bins, raw_score
    FROM ranked_candidates
    SEMI JOIN (SELECT * FROM targets WHERE data_type = 'validation') USING (ticker, friday_date)
    UNION ALL
    SELECT model_name, 'live', 10, raw_score FROM ranked_candidates WHERE friday_date = 20210604
),
ranges AS (
    SELECT model_name, data_type, bins, if(min(raw_score) = max(raw_score), 0.5, 0) AS padding,
           min(raw_score) - padding AS low, max(raw_score) + padding AS high
    FROM scores
    GROUP BY model_name, data_type, bins
),
edges AS (
    SELECT model_name, data_type, bin_no, bin_no = bins - 1 AS is_last,
           low + bin_no * ((high - low) / bins) AS lower_edge,
           if(is_last, high, low + (bin_no + 1) * ((high - low) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges)
)
SELECT model_name, data_type, bin_no, lower_edge, upper_edge,
       count(*) FILTER (raw_score >= lower_edge AND (raw_score < upper_edge OR is_last)) AS n_rows
FROM edges JOIN scores USING (model_name, data_type)
GROUP BY ALL
