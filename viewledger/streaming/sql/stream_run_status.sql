WITH marks AS (
    SELECT insert_id, logged_at, json_payload.run_id AS run_id,
           regexp_extract(json_payload.message, '^Pipeline (started|complete|failed)', 1) AS word
    FROM ${job_entries}
    WHERE json_payload.run_id IS NOT NULL
)
SELECT s.insert_id, s.run_id, s.logged_at AS started_at, e.logged_at AS ended_at,
       coalesce(e.word, 'timed_out') AS outcome
FROM marks s
LEFT JOIN marks e
       ON e.run_id = s.run_id AND e.word IN ('complete', 'failed')
      AND e.logged_at BETWEEN s.logged_at AND s.logged_at + INTERVAL 540 SECONDS
WHERE s.word = 'started'
QUALIFY row_number() OVER (PARTITION BY s.insert_id ORDER BY e.logged_at, e.insert_id) = 1
