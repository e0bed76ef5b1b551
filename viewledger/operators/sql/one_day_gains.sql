-- Views gained since the calendar day before, where both days have views.
SELECT today.video_id, today.snapshot_date, today.view_count - yesterday.view_count AS gain
FROM ${observed_views} today
JOIN ${observed_views} yesterday
  ON yesterday.video_id = today.video_id AND yesterday.snapshot_date = today.snapshot_date - 1
