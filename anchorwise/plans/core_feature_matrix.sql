-- Label, timing and sleep-history features per valid episode.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), e AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us, onset_latency_seconds / 60.0 AS lat, CAST(onset_latency_seconds < 900 AS INTEGER) AS y FROM v), t AS (SELECT episode_id, bedtime_start_timestamp AT TIME ZONE 'UTC' AS t FROM v)
SELECT e.episode_id, e.participant_id, e.y AS target_sleep_success_15,
       hour(t) + minute(t) / 60.0 + second(t) / 3600.0 AS bed_hour,
       sin(2 * pi() * (hour(t) + minute(t) / 60.0 + second(t) / 3600.0) / 24) AS bed_hour_sin,
       cos(2 * pi() * (hour(t) + minute(t) / 60.0 + second(t) / 3600.0) / 24) AS bed_hour_cos,
       CAST(isodow(t) AS INTEGER) AS weekday, CAST(isodow(t) >= 6 AS INTEGER) AS is_weekend,
       CAST(month(t) AS INTEGER) AS month,
       lag(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id) AS prev_latency_minutes,
       CAST(lag(y) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id) AS INTEGER) AS prev_success,
       (a_us - lag(a_us) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id)) / 3600000000.0 AS hours_since_prev_bedtime,
       avg(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS latency_mean_3,
       stddev_samp(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS latency_std_3,
       avg(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS latency_mean_7,
       stddev_samp(lat) OVER (PARTITION BY participant_id ORDER BY a_us, episode_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS latency_std_7
FROM e JOIN t USING (episode_id)
