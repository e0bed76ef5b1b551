WITH calls AS (
    SELECT *,
           fetched_at - lag(fetched_at) OVER (PARTITION BY channel_id ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT response_id, channel_id, fetched_at, status FROM api_responses)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 600 SECONDS)
                  OVER (PARTITION BY channel_id ORDER BY fetched_at) AS session_no
    FROM calls
)
SELECT channel_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(*) AS responses, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
       session_end - session_start > INTERVAL 540 SECONDS AS over_limit
FROM numbered
GROUP BY channel_id, session_no
