-- The last response of each request, with its outcome and its parsed body.
WITH last_responses AS (
    SELECT *,
           count(DISTINCT response_id) OVER request AS responses,
           try_cast(body AS JSON) AS document
    FROM api_responses
    WINDOW request AS (PARTITION BY kind, channel_id, data_date, request_key)
    QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, attempt DESC, response_id DESC) = 1
), opened AS (
    SELECT *,
           json_extract(document, if(kind IN ('playlist', 'videos'), '$.items', '$.rows')) AS list,
           coalesce(json_extract(list, '$[*]'), []) AS entries
    FROM last_responses
), checked AS (
    SELECT *, list_transform(entries, lambda e: coalesce(CASE kind
        WHEN 'playlist' THEN json_type(e, '$.contentDetails.videoId') = 'VARCHAR'
        WHEN 'videos' THEN json_type(e, '$.id') = 'VARCHAR'
            AND list_bool_and([
                regexp_full_match(coalesce(e ->> ('$.statistics.' || k), '0'), '[+-]?[0-9]+')
                FOR k IN ['viewCount', 'likeCount', 'commentCount', 'favoriteCount']])
        ELSE json_type(e, '$[0]') IN ('VARCHAR', if(kind = 'traffic_report', 'NULL', 'VARCHAR'))
            AND list_bool_and([
                coalesce(json_type(json_extract(e, n)), '')
                    IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
                FOR n IN if(kind = 'traffic_report', [1, 2], [1, 2, 3, 4, 5, 6])])
            AND list_bool_and([
                coalesce(try_cast(json_extract_string(e, n) AS DOUBLE), 0) % 1 = 0
                FOR n IN if(kind = 'traffic_report', [1], [4, 5, 6])])
        END, false)) AS verdicts
    FROM opened
)
SELECT kind, channel_id, data_date, request_key, response_id, status, error, responses,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN kind IN ('playlist', 'videos', 'video_report', 'traffic_report')
                 AND json_type(document) = 'OBJECT'
                 AND coalesce(json_type(list), 'NULL') IN ('ARRAY', 'NULL')
                 AND NOT list_contains(verdicts, false) THEN 'ok'
            ELSE 'malformed' END AS outcome,
       body, document, entries
FROM checked
