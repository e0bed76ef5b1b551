WITH entries AS (
    SELECT *, coalesce(json_payload.message, text_payload) AS text,
           row_number() OVER worker AS entry_no,
           count(*) FILTER (contains(text, 'Pipeline started')) OVER worker AS run_no
    FROM ${job_entries}
    WHERE instance_id IS NOT NULL
    WINDOW worker AS (PARTITION BY instance_id ORDER BY logged_at, insert_id)
), runs AS (
    SELECT instance_id, list(entries ORDER BY entry_no) AS held, held[1] AS opening,
           [e FOR e IN held[2:] IF regexp_matches(e.text, 'Pipeline (complete|failed)')][1]
               AS ending,
           count(*) FILTER (severity = 'WARNING') AS warnings
    FROM entries
    WHERE run_no > 0
    GROUP BY instance_id, run_no
)
SELECT opening.insert_id AS insert_id, instance_id,
       nullif(regexp_extract(opening.text, 'run_id=([0-9a-f]{8})', 1), '') AS run_id,
       opening.logged_at AS started_at, ending.logged_at AS ended_at,
       CASE WHEN ending IS NULL THEN 'unfinished'
            WHEN contains(ending.text, 'Pipeline failed') THEN 'failed'
            ELSE 'complete' END AS outcome,
       len(held) AS entries, warnings,
       if(outcome = 'complete',
          try_cast(regexp_extract(ending.text, 'videos=([0-9]+)', 1) AS BIGINT), NULL) AS videos
FROM runs
