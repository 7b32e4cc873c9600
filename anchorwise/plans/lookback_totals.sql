-- Pedometer activity over 1, 3 and 6 hours before each bedtime.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), a AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us FROM v),
r AS (SELECT participant_id, epoch_us(ts) AS r_us,
             CASE WHEN (CAST(steps AS VARCHAR) = 'nan') THEN NULL ELSE steps END AS steps
      FROM (SELECT DISTINCT * FROM step_counts)),
j AS (SELECT a.episode_id, a.a_us - r.r_us AS age, r.steps
      FROM a LEFT JOIN r ON a.participant_id = r.participant_id
       AND r.r_us < a.a_us AND r.r_us >= a.a_us - 21600000000)
SELECT j.episode_id,
       count(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN 1 END) AS steps_1h_records,
       coalesce(sum(CASE WHEN (j.age > 0 AND j.age <= 3600000000) AND steps >= 0 THEN steps END), 0.0) AS steps_1h_sum,
       avg(CASE WHEN (j.age > 0 AND j.age <= 3600000000) AND steps >= 0 THEN steps END) AS steps_1h_mean,
       max(CASE WHEN (j.age > 0 AND j.age <= 3600000000) AND steps >= 0 THEN steps END) AS steps_1h_max,
       count(CASE WHEN (j.age > 0 AND j.age <= 3600000000) AND steps > 0 THEN 1 END) AS steps_1h_active_records,
       min(CASE WHEN (j.age > 0 AND j.age <= 3600000000) AND steps > 0 THEN age END) / 60000000.0 AS steps_1h_minutes_since_active,
       count(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN 1 END) AS steps_3h_records,
       coalesce(sum(CASE WHEN (j.age > 0 AND j.age <= 10800000000) AND steps >= 0 THEN steps END), 0.0) AS steps_3h_sum,
       avg(CASE WHEN (j.age > 0 AND j.age <= 10800000000) AND steps >= 0 THEN steps END) AS steps_3h_mean,
       max(CASE WHEN (j.age > 0 AND j.age <= 10800000000) AND steps >= 0 THEN steps END) AS steps_3h_max,
       count(CASE WHEN (j.age > 0 AND j.age <= 10800000000) AND steps > 0 THEN 1 END) AS steps_3h_active_records,
       min(CASE WHEN (j.age > 0 AND j.age <= 10800000000) AND steps > 0 THEN age END) / 60000000.0 AS steps_3h_minutes_since_active,
       count(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN 1 END) AS steps_6h_records,
       coalesce(sum(CASE WHEN (j.age > 0 AND j.age <= 21600000000) AND steps >= 0 THEN steps END), 0.0) AS steps_6h_sum,
       avg(CASE WHEN (j.age > 0 AND j.age <= 21600000000) AND steps >= 0 THEN steps END) AS steps_6h_mean,
       max(CASE WHEN (j.age > 0 AND j.age <= 21600000000) AND steps >= 0 THEN steps END) AS steps_6h_max,
       count(CASE WHEN (j.age > 0 AND j.age <= 21600000000) AND steps > 0 THEN 1 END) AS steps_6h_active_records,
       min(CASE WHEN (j.age > 0 AND j.age <= 21600000000) AND steps > 0 THEN age END) / 60000000.0 AS steps_6h_minutes_since_active
FROM j GROUP BY j.episode_id
