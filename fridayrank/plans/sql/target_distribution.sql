-- uses: finite_labels
SELECT row_number() OVER (ORDER BY count(*) DESC, target)::INT AS place, target, count(*) AS n_rows,
       count(*) FILTER (data_type = 'train') AS train_rows,
       count(*) FILTER (data_type = 'validation') AS validation_rows,
       count(*) / sum(count(*)) OVER () AS row_share
FROM finite_labels
GROUP BY target
