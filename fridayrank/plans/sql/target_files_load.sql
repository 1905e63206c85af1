WITH files AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM target_files
),
lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '((?: *"(?:[^"]|"")*")?[^,]*),', 1) AS raw FROM lines
),
parsed AS (
    SELECT file_id, line_no, line,
           len([f FOR f IN raw IF regexp_matches(f, '^ *"(?:[^"]|"")*$')]) > 0 AS is_open,
           [if(regexp_matches(f, '^ *"'),
               replace(regexp_replace(f, '^ *"((?:[^"]|"")*)"', '\1'), '""', '"'), f)
            FOR f IN raw] AS fields
    FROM split
),
records AS (
    SELECT file_id, r.line_no,
           h.is_open OR list_sort([name FOR name IN h.fields
                                   IF name IN ('ticker', 'friday_date', 'data_type', 'target')])
               <> ['data_type', 'friday_date', 'target', 'ticker'] AS bad_header,
           r.is_open OR len(r.fields) <> len(h.fields) AS bad_shape,
           trim(r.fields[list_position(h.fields, 'ticker')], ' ') AS ticker,
           trim(r.fields[list_position(h.fields, 'friday_date')], ' ') AS day,
           trim(r.fields[list_position(h.fields, 'data_type')], ' ') AS data_type,
           trim(r.fields[list_position(h.fields, 'target')], ' ') AS target
    FROM parsed r JOIN parsed h USING (file_id)
    WHERE h.line_no = 1 AND r.line_no > 1 AND r.line <> ''
),
judged AS (
    SELECT *,
           CASE WHEN bad_header THEN 'bad_header'
                WHEN bad_shape THEN 'bad_shape'
                WHEN ticker = '' THEN 'bad_ticker'
                WHEN NOT regexp_full_match(day, '[0-9]{8}') OR day LIKE '0000%'
                     OR try_cast(concat_ws('-', day[:4], day[5:6], day[7:]) AS DATE) IS NULL
                    THEN 'bad_date'
                WHEN data_type NOT IN ('train', 'validation') THEN 'bad_split'
                WHEN NOT regexp_full_match(target, '[0-9]+(\.[0-9]+)?')
                     OR try_cast(target AS DOUBLE) > 1 THEN 'bad_target'
                ELSE 'ok' END AS status
    FROM records
)
SELECT file_id, line_no, status,
       if(status = 'ok', ticker, NULL) AS ticker,
       if(status = 'ok', day, NULL)::INT AS friday_date,
       if(status = 'ok', data_type, NULL) AS data_type,
       if(status = 'ok', target, NULL)::DOUBLE AS target
FROM judged
