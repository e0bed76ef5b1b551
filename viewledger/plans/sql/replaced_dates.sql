-- The dates that daily loads replace.
SELECT run_date FROM ${daily_runs} WHERE is_ok
