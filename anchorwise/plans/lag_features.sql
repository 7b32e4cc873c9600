-- Latency, label and gap of each participant's previous valid episode.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), e AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us, onset_latency_seconds / 60.0 AS lat, CAST(onset_latency_seconds < 900 AS INTEGER) AS y FROM v)
SELECT episode_id, lag(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id) AS prev_latency_minutes,
       CAST(lag(y) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id) AS INTEGER) AS prev_success,
       (a_us - lag(a_us) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id)) / 3600000000.0 AS hours_since_prev_bedtime
FROM e
