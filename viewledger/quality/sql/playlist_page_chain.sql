WITH RECURSIVE pages AS (
    SELECT channel_id, data_date AS run_date, split_part(request_key, ':', 1) AS playlist_id,
           request_key[length(playlist_id) + 2:] AS token, outcome, len(entries) AS ids,
           coalesce(document ->> 'nextPageToken', '') AS next_token
    FROM ${deciding_responses}
    WHERE kind = 'playlist' AND contains(request_key, ':')
), walk AS (
    SELECT channel_id, run_date, playlist_id, count(*) AS pages_landed, '' AS token,
           []::VARCHAR[] AS visited, 0::BIGINT AS ids_reached
    FROM pages
    GROUP BY channel_id, run_date, playlist_id
    UNION ALL
    SELECT channel_id, run_date, playlist_id, pages_landed, next_token,
           list_append(visited, token), ids_reached + ids
    FROM walk JOIN pages USING (channel_id, run_date, playlist_id, token)
    WHERE outcome = 'ok' AND NOT list_contains(visited, token)
)
SELECT channel_id, run_date, playlist_id, pages_landed, len(visited) AS pages_reached, ids_reached,
       CASE WHEN NOT list_contains(visited, token) THEN 'broken'
            WHEN token = '' THEN 'complete' ELSE 'loop' END AS chain_status
FROM walk
QUALIFY pages_reached = max(pages_reached) OVER (PARTITION BY channel_id, run_date, playlist_id)
