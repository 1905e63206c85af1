-- The whole history is rewritten after every answer, as the rule states it.
WITH RECURSIVE points AS (
    SELECT trend_topics, fetched_at, response_id, unnest(points) AS point
    FROM trend_responses
    WHERE error_text IS NULL
),
answered AS (
    SELECT trend_topics, response_id, point.week_start AS week_start, max(point.trend) AS trend,
           dense_rank() OVER (PARTITION BY trend_topics ORDER BY fetched_at, response_id) AS turn
    FROM points
    WHERE point.week_start IS NOT NULL AND point.trend IS NOT NULL
    GROUP BY trend_topics, fetched_at, response_id, point.week_start
),
stored_weeks AS (
    SELECT trend_topics, week_start, arg_max(trend, fetched_at) AS trend
    FROM trends_raw
    WHERE trend IS NOT NULL
    GROUP BY trend_topics, week_start
),
-- A week that only a later answer brings waits here with a null interest.
history AS (
    SELECT trend_topics, week_start, 0::BIGINT AS turn, trend::DOUBLE AS interest,
           1::DOUBLE AS scale_factor, NULL::BIGINT AS response_id
    FROM stored_weeks
    FULL JOIN (SELECT DISTINCT trend_topics, week_start FROM answered)
        USING (trend_topics, week_start)
    UNION ALL
    SELECT trend_topics, week_start, turn + 1, coalesce(answer, interest * factor),
           if(answer IS NULL, scale_factor * factor, 1), coalesce(answer_id, response_id)
    FROM (
        SELECT h.*, a.trend AS answer, a.response_id AS answer_id,
               coalesce(sum(if(a.trend > 0 AND interest > 0, a.trend, NULL)) OVER topic
                        / sum(if(a.trend > 0 AND interest > 0, interest, NULL)) OVER topic, 1)
                   AS factor
        FROM history h
        SEMI JOIN answered n ON n.trend_topics = h.trend_topics AND n.turn = h.turn + 1
        LEFT JOIN answered a
            ON a.trend_topics = h.trend_topics AND a.week_start = h.week_start
           AND a.turn = h.turn + 1
        WINDOW topic AS (PARTITION BY h.trend_topics)
    )
)
SELECT trend_topics, week_start, interest, scale_factor, response_id
FROM history
QUALIFY turn = max(turn) OVER (PARTITION BY trend_topics)
