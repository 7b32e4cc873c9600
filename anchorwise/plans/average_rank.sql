-- Days of each participant ranked by activity score, ties sharing the mean rank.
WITH d AS (SELECT participant_id, day, CASE WHEN regexp_full_match(trim(CAST(activity_score AS VARCHAR), ' 	
'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(activity_score AS VARCHAR), ' 	
') AS DOUBLE) END AS activity_score
      FROM (SELECT *, row_number() OVER (PARTITION BY participant_id, day ORDER BY synced_at DESC,
                   activity_score DESC NULLS LAST, readiness_score DESC NULLS LAST) AS rn
            FROM daily_scores) WHERE rn = 1)
SELECT participant_id, day, activity_score,
       CASE WHEN activity_score IS NULL THEN NULL ELSE
         CAST(rank() OVER (PARTITION BY participant_id ORDER BY activity_score DESC NULLS LAST) AS DOUBLE)
         + (count(*) OVER (PARTITION BY participant_id, activity_score) - 1) / 2.0 END AS activity_rank
FROM d
