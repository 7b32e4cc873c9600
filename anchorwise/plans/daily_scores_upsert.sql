-- Latest sync per participant and day, with text scores parsed to numbers.
SELECT participant_id, day, CASE WHEN regexp_full_match(trim(CAST(activity_score AS VARCHAR), ' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(activity_score AS VARCHAR), ' \t\n\r') AS DOUBLE) END AS activity_score, CASE WHEN regexp_full_match(trim(CAST(readiness_score AS VARCHAR), ' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(readiness_score AS VARCHAR), ' \t\n\r') AS DOUBLE) END AS readiness_score, synced_at
FROM (SELECT *, row_number() OVER (PARTITION BY participant_id, day ORDER BY synced_at DESC,
             activity_score DESC NULLS LAST, readiness_score DESC NULLS LAST) AS rn
      FROM daily_scores)
WHERE rn = 1
