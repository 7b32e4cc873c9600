-- Rows read and distinct rows of every raw table.
SELECT 'roster' AS table_name, (SELECT count(*) FROM roster) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM roster)) AS distinct_rows
UNION ALL
SELECT 'sleep_episodes' AS table_name, (SELECT count(*) FROM sleep_episodes) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM sleep_episodes)) AS distinct_rows
UNION ALL
SELECT 'hrv_readings' AS table_name, (SELECT count(*) FROM hrv_readings) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM hrv_readings)) AS distinct_rows
UNION ALL
SELECT 'step_counts' AS table_name, (SELECT count(*) FROM step_counts) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM step_counts)) AS distinct_rows
UNION ALL
SELECT 'context_log' AS table_name, (SELECT count(*) FROM context_log) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM context_log)) AS distinct_rows
UNION ALL
SELECT 'mood_reports' AS table_name, (SELECT count(*) FROM mood_reports) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM mood_reports)) AS distinct_rows
UNION ALL
SELECT 'daily_scores' AS table_name, (SELECT count(*) FROM daily_scores) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_scores)) AS distinct_rows
