-- View growth, with the names of the stored tables standing for their updated selves.
WITH updated_metadata AS MATERIALIZED ${load_video_metadata},
     updated_stats AS MATERIALIZED ${load_video_stats}
SELECT * FROM (
    WITH video_metadata AS (FROM updated_metadata), daily_video_stats AS (FROM updated_stats)
    FROM ${view_growth}
)
