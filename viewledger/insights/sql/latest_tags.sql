-- Each video of the latest snapshot with each of its tags.
SELECT DISTINCT video_id, snapshot_date, lower(trim(written, ' ')) AS tag
FROM (SELECT video_id, snapshot_date, unnest(string_split(max(tags), ',')) AS written
      FROM ${latest_metadata} GROUP BY video_id, snapshot_date)
WHERE tag <> ''
