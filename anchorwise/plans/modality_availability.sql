-- Which participant has which modality, with distinct-record counts.
SELECT participant_id, count(CASE WHEN m = 'roster' THEN 1 END) > 0 AS in_roster,
       count(CASE WHEN m = 'sleep_episodes' THEN 1 END) AS n_sleep_episodes, count(CASE WHEN m = 'sleep_episodes' THEN 1 END) > 0 AS has_sleep_episodes,
       count(CASE WHEN m = 'hrv_readings' THEN 1 END) AS n_hrv_readings, count(CASE WHEN m = 'hrv_readings' THEN 1 END) > 0 AS has_hrv_readings,
       count(CASE WHEN m = 'step_counts' THEN 1 END) AS n_step_counts, count(CASE WHEN m = 'step_counts' THEN 1 END) > 0 AS has_step_counts,
       count(CASE WHEN m = 'context_log' THEN 1 END) AS n_context_log, count(CASE WHEN m = 'context_log' THEN 1 END) > 0 AS has_context_log,
       count(CASE WHEN m = 'mood_reports' THEN 1 END) AS n_mood_reports, count(CASE WHEN m = 'mood_reports' THEN 1 END) > 0 AS has_mood_reports,
       count(CASE WHEN m = 'daily_scores' THEN 1 END) AS n_daily_scores, count(CASE WHEN m = 'daily_scores' THEN 1 END) > 0 AS has_daily_scores
FROM (SELECT participant_id, 'roster' AS m FROM roster UNION ALL SELECT participant_id, 'sleep_episodes' FROM (SELECT DISTINCT * FROM sleep_episodes) UNION ALL SELECT participant_id, 'hrv_readings' FROM (SELECT DISTINCT * FROM hrv_readings) UNION ALL SELECT participant_id, 'step_counts' FROM (SELECT DISTINCT * FROM step_counts) UNION ALL SELECT participant_id, 'context_log' FROM (SELECT DISTINCT * FROM context_log) UNION ALL SELECT participant_id, 'mood_reports' FROM (SELECT DISTINCT * FROM mood_reports) UNION ALL SELECT participant_id, 'daily_scores' FROM (SELECT DISTINCT * FROM daily_scores)) t WHERE participant_id IS NOT NULL GROUP BY participant_id
