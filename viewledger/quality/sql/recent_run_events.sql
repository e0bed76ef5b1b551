SELECT insert_id, logged_at, text_payload, json_payload.message AS message
FROM ${job_entries}
WHERE regexp_matches(concat_ws(chr(10), text_payload, message),
                     'Pipeline (started|complete|failed)')
  AND logged_at >= TIMESTAMPTZ '2025-03-27 00:00:00+00'
ORDER BY logged_at DESC, insert_id DESC
LIMIT 10
