-- uses: price_batch_ingest
WITH requests AS (
    SELECT batch_id, fetched_at, unnest(string_split(symbols, ' ')) AS yahoo,
           batch_id IN (SELECT batch_id FROM prices_wide WHERE error_text IS NOT NULL) AS failed
    FROM prices_wide
)
SELECT yahoo, if(bool_or(failed), 'batch_failed', 'no_data') AS reason,
       count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT batch_id) FILTER (failed) AS n_failed,
       max(fetched_at) AS last_asked
FROM requests
WHERE yahoo <> '' AND yahoo NOT IN (SELECT yahoo FROM price_batch_ingest)
GROUP BY yahoo
