-- Slow, quick and total counts and rates at 10, 15 and 20 minute cut-offs.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), c AS (SELECT * FROM (VALUES (10), (15), (20)) t(cutoff_minutes))
SELECT cutoff_minutes, total_episodes, slow_count, total_episodes - slow_count AS quick_count,
       CASE WHEN total_episodes = 0 THEN NULL ELSE slow_count / total_episodes END AS slow_rate,
       CASE WHEN total_episodes = 0 THEN NULL ELSE (total_episodes - slow_count) / total_episodes END AS quick_rate
FROM (SELECT c.cutoff_minutes, (SELECT count(*) FROM v) AS total_episodes,
             (SELECT count(*) FROM v WHERE onset_latency_seconds >= 60 * c.cutoff_minutes) AS slow_count
      FROM c)
