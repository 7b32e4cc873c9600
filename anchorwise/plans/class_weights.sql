-- Balanced class weights of the success label.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), c AS (SELECT CAST(onset_latency_seconds < 900 AS INTEGER) AS label, count(*) AS count FROM v GROUP BY 1)
SELECT label, count, (SELECT sum(count) FROM c) / ((SELECT count(*) FROM c) * count) AS weight FROM c
