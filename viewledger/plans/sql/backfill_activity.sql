SELECT if(grouping(snapshot_date) = 0, 'day', 'total') AS row_kind, snapshot_date,
       count(*) FILTER (side = 'analytics') AS analytics_rows,
       count(*) FILTER (side = 'traffic') AS traffic_rows
FROM (SELECT snapshot_date, 'calendar' AS side FROM ${backfill_dates}
      UNION ALL SELECT snapshot_date, 'analytics' FROM ${backfilled_analytics}
      UNION ALL SELECT snapshot_date, 'traffic' FROM ${backfilled_traffic})
GROUP BY ROLLUP (snapshot_date)
