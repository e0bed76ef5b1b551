WITH RECURSIVE uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM ${latest_tags}
), links AS (
    SELECT a.tag AS member, b.tag AS other
    FROM uses a JOIN uses b USING (video_id)
    GROUP BY a.tag, a.videos, b.tag, b.videos
    HAVING count(*) >= 2 AND 5 * count(*) >= a.videos + b.videos - count(*)
), connected AS (
    SELECT tag, videos, tag AS member FROM uses
    UNION
    SELECT tag, videos, other FROM connected JOIN links USING (member)
)
SELECT tag, videos, min(member) AS topic, count(*) AS topic_size FROM connected GROUP BY ALL
