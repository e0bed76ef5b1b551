-- Each channel and date with a playlist request, and whether all its catalog requests are 'ok'.
SELECT channel_id, data_date AS run_date, bool_and(outcome = 'ok') AS is_ok
FROM ${deciding_responses}
WHERE kind IN ('playlist', 'videos')
GROUP BY ALL
HAVING bool_or(kind = 'playlist')
