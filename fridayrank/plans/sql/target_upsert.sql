-- uses: target_files_load
WITH stored_labels AS (
    SELECT DISTINCT ticker, friday_date, data_type, if(isfinite(target), target, NULL) AS target,
           true AS is_stored
    FROM targets
),
winners AS (
    SELECT ticker, friday_date, data_type, target
    FROM target_files_load JOIN target_files USING (file_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, friday_date ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT ticker, friday_date,
       coalesce(w.data_type, s.data_type) AS data_type,
       coalesce(w.target, s.target) AS target,
       CASE WHEN is_stored IS NULL THEN 'inserted'
            WHEN w.target IS NULL THEN 'kept'
            WHEN w.data_type IS DISTINCT FROM s.data_type OR w.target IS DISTINCT FROM s.target
                THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM stored_labels s FULL JOIN winners w USING (ticker, friday_date)
