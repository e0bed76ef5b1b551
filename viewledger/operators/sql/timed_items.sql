-- Video items with their durations read.
WITH parts AS (
    SELECT *,
           coalesce(e ->> '$.contentDetails.duration', 'PT0S') AS duration_text,
           regexp_extract(duration_text, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', ['h', 'm', 's'])
               AS digits,
           ('0' || digits['h'])::BIGINT AS h,
           ('0' || digits['m'])::BIGINT AS m,
           ('0' || digits['s'])::BIGINT AS s
    FROM ${readable_entries}
    WHERE kind = 'videos'
)
SELECT *,
       3600 * h + 60 * m + s AS duration_seconds,
       if(h > 0, printf('%d:%02d:%02d', h, m, s), printf('%d:%02d', m, s)) AS duration_formatted,
       if(duration_seconds <= 180, 'short', 'full_length') AS video_type
FROM parts
