-- Mean and sample std of latency over the last 3 and 7 earlier episodes.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), e AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us, onset_latency_seconds / 60.0 AS lat, CAST(onset_latency_seconds < 900 AS INTEGER) AS y FROM v)
SELECT episode_id,
       avg(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS latency_mean_3,
       stddev_samp(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS latency_std_3,
       avg(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS latency_mean_7,
       stddev_samp(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS latency_std_7
FROM e
