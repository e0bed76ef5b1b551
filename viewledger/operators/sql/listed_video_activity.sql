SELECT channel_id, run_date AS snapshot_date, video_id,
       NULL::BIGINT AS impressions, NULL::DOUBLE AS impression_ctr,
       NULL::DOUBLE AS annotation_click_through_rate, NULL::DOUBLE AS card_click_rate,
       estimated_minutes_watched, average_view_duration_seconds, average_view_percentage,
       subscribers_gained, subscribers_lost, shares
FROM ${video_report_decode} JOIN ${run_catalogs} USING (channel_id, activity_date, video_id)
