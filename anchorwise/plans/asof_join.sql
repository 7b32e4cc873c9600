-- Latest mood report strictly before each bedtime, at most 24 hours old.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), a AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us FROM v),
r AS (SELECT DISTINCT record_id, participant_id, epoch_us(ts) AS r_us,
             CASE WHEN (CAST(mood AS VARCHAR) = 'nan') THEN NULL ELSE mood END AS mood,
             CASE WHEN (CAST(stress AS VARCHAR) = 'nan') THEN NULL ELSE stress END AS stress,
             CASE WHEN (CAST(energy AS VARCHAR) = 'nan') THEN NULL ELSE energy END AS energy
      FROM mood_reports),
j AS (SELECT a.episode_id, r.record_id, r.mood, r.stress, r.energy, (a.a_us - r.r_us) / 60000000.0 AS age_minutes,
             row_number() OVER (PARTITION BY a.episode_id ORDER BY r.r_us DESC, r.record_id DESC) AS rn
      FROM a LEFT JOIN r ON a.participant_id = r.participant_id
       AND r.r_us < a.a_us AND r.r_us >= a.a_us - 86400000000)
SELECT episode_id, record_id, mood, stress, energy, age_minutes FROM j WHERE rn = 1
