-- Activity and readiness of the UTC day before each bedtime's date.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400),
d AS (SELECT participant_id, day, CASE WHEN regexp_full_match(trim(CAST(activity_score AS VARCHAR), ' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(activity_score AS VARCHAR), ' \t\n\r') AS DOUBLE) END AS activity_score, CASE WHEN regexp_full_match(trim(CAST(readiness_score AS VARCHAR), ' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(readiness_score AS VARCHAR), ' \t\n\r') AS DOUBLE) END AS readiness_score
      FROM (SELECT *, row_number() OVER (PARTITION BY participant_id, day ORDER BY synced_at DESC,
                   activity_score DESC NULLS LAST, readiness_score DESC NULLS LAST) AS rn
            FROM daily_scores) WHERE rn = 1),
a AS (SELECT episode_id, participant_id,
             CAST(CAST(bedtime_start_timestamp AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 DAY AS DATE) AS day FROM v)
SELECT a.episode_id, a.day, d.activity_score, d.readiness_score
FROM a LEFT JOIN d ON a.participant_id = d.participant_id AND a.day = d.day
