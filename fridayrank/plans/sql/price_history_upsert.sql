-- uses: latest_downloads, price_batch_ingest
SELECT yahoo, trade_date,
       if(s.fetched_at IS NULL OR i.fetched_at > s.fetched_at, i.adj_close, s.adj_close)
           AS adj_close,
       greatest(s.fetched_at, i.fetched_at) AS fetched_at,
       CASE WHEN s.fetched_at IS NULL THEN 'inserted'
            WHEN i.fetched_at > s.fetched_at AND i.adj_close <> s.adj_close THEN 'updated'
            WHEN i.fetched_at > s.fetched_at THEN 'confirmed'
            ELSE 'kept' END AS merge_action
FROM latest_downloads s FULL JOIN price_batch_ingest i USING (yahoo, trade_date)
