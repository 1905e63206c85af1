-- uses: eligible_symbols
WITH numbered AS (
    SELECT yahoo, (row_number() OVER (ORDER BY yahoo) - 1) // 1000 AS batch_no
    FROM (SELECT DISTINCT yahoo FROM eligible_symbols)
)
SELECT batch_no, count(*)::INT AS n_symbols, string_agg(yahoo, ' ' ORDER BY yahoo) AS symbols
FROM numbered
GROUP BY batch_no
