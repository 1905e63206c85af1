WITH RECURSIVE spokes AS (
    SELECT map_order, min(map_order) OVER (PARTITION BY bloomberg_ticker) AS hub
    FROM ticker_map
    WHERE bloomberg_ticker IS NOT NULL
    UNION
    SELECT map_order, min(map_order) OVER (PARTITION BY yahoo)
    FROM ticker_map
    WHERE yahoo IS NOT NULL
),
links (one, other) AS (SELECT map_order, hub FROM spokes UNION SELECT hub, map_order FROM spokes),
-- Each row takes the least number that a linked row has, until none changes.
members (map_order, group_id) USING KEY (map_order) AS (
    SELECT map_order, map_order FROM ticker_map
    UNION
    SELECT other, min(changed.group_id)
    FROM members changed
    JOIN links ON one = changed.map_order
    JOIN recurring.members known ON known.map_order = other
    WHERE changed.group_id < known.group_id
    GROUP BY other
)
SELECT map_order, group_id, count(*) OVER listing AS group_rows,
       arg_max(bloomberg_ticker, map_order) FILTER (bloomberg_ticker IS NOT NULL) OVER listing
           AS current_ticker
FROM members JOIN ticker_map USING (map_order)
WINDOW listing AS (PARTITION BY group_id)
