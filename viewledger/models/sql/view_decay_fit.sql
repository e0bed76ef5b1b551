SELECT video_id, count(*) AS points,
       if(min(y) = max(y), 0, regr_slope(y, x)) AS slope,
       if(min(y) = max(y), min(y), regr_intercept(y, x)) AS intercept,
       if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM (SELECT video_id, ln(1 + (snapshot_date - published)) AS x, ln(gain) AS y
      FROM ${one_day_gains} JOIN ${publication_dates} USING (video_id)
      WHERE gain > 0 AND snapshot_date >= published)
GROUP BY video_id
HAVING count(*) >= 5
