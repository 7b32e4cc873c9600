-- Context-event counts and distinct normalized categories over 3 and 6 hours.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), a AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us FROM v),
r AS (SELECT participant_id, epoch_us(ts) AS r_us,
             nfc_normalize(lower(trim(regexp_replace(category, '\s+', ' ', 'g')))) AS label
      FROM (SELECT DISTINCT * FROM context_log)),
j AS (SELECT a.episode_id, a.a_us - r.r_us AS age, r.label
      FROM a LEFT JOIN r ON a.participant_id = r.participant_id
       AND r.r_us < a.a_us AND r.r_us >= a.a_us - 21600000000)
SELECT j.episode_id,
       count(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN 1 END) AS context_3h_count,
       count(DISTINCT CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN label END) AS context_3h_categories,
       count(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN 1 END) AS context_6h_count,
       count(DISTINCT CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN label END) AS context_6h_categories
FROM j GROUP BY j.episode_id
