WITH placed AS (
    SELECT *, to_timestamp(900 * (epoch_us(fetched_at) // 900000000 - unnest(range(4))))
                  AS window_start
    FROM (SELECT DISTINCT response_id, kind, fetched_at, status FROM api_responses)
)
SELECT window_start, kind, count(*) AS responses, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS other_failures,
       (throttled + other_failures) / responses AS failure_rate
FROM placed
GROUP BY window_start, kind
