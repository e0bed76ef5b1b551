SELECT snapshot_date, total_views, daily_view_delta AS daily_delta FROM ${channel_growth}
