-- Valid episodes with latency in minutes and both labels.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400)
SELECT episode_id, participant_id, bedtime_start_timestamp,
       onset_latency_seconds / 60.0 AS onset_latency_minutes,
       CAST(onset_latency_seconds < 900 AS INTEGER) AS target_sleep_success_15,
       1 - CAST(onset_latency_seconds < 900 AS INTEGER) AS target_slow_onset_15
FROM v
