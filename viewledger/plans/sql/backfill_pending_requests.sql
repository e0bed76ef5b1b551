SELECT video_id, snapshot_date AS activity_date,
       CASE WHEN count(outcome) = 0 THEN 'never_fetched'
            WHEN bool_or(outcome = 'failed') THEN 'failed' ELSE 'malformed' END AS reason,
       coalesce(sum(responses), 0)::BIGINT AS responses
FROM (SELECT video_id, unnest(ARRAY ${backfill_dates}) AS snapshot_date FROM ${latest_video_ids})
LEFT JOIN ${deciding_responses}
       ON kind = 'traffic_report' AND request_key = video_id AND data_date = snapshot_date
GROUP BY video_id, snapshot_date
HAVING count(*) FILTER (outcome = 'ok') = 0
