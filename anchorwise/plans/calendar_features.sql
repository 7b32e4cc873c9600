-- Six UTC timing features of each bedtime.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), b AS (SELECT episode_id, bedtime_start_timestamp AT TIME ZONE 'UTC' AS t FROM v)
SELECT episode_id,
       hour(t) + minute(t) / 60.0 + second(t) / 3600.0 AS bed_hour,
       sin(2 * pi() * (hour(t) + minute(t) / 60.0 + second(t) / 3600.0) / 24) AS bed_hour_sin,
       cos(2 * pi() * (hour(t) + minute(t) / 60.0 + second(t) / 3600.0) / 24) AS bed_hour_cos,
       CAST(isodow(t) AS INTEGER) AS weekday,
       CAST(isodow(t) >= 6 AS INTEGER) AS is_weekend,
       CAST(month(t) AS INTEGER) AS month
FROM b
