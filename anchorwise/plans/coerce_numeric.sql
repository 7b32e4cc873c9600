-- Daily score text parsed to numbers, every input row kept.
SELECT participant_id, day, synced_at, CASE WHEN regexp_full_match(trim(CAST(activity_score AS VARCHAR), ' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(activity_score AS VARCHAR), ' \t\n\r') AS DOUBLE) END AS activity_value, CASE WHEN regexp_full_match(trim(CAST(readiness_score AS VARCHAR), ' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(readiness_score AS VARCHAR), ' \t\n\r') AS DOUBLE) END AS readiness_value
FROM daily_scores
