-- Mood reports of each participant ranked by stress, ties to the smaller record id.
WITH r AS (SELECT DISTINCT record_id, participant_id,
                  CASE WHEN CAST(stress AS VARCHAR) = 'nan' THEN NULL ELSE stress END AS stress
           FROM mood_reports)
SELECT record_id, participant_id, stress,
       CASE WHEN stress IS NULL THEN NULL ELSE CAST(row_number() OVER (PARTITION BY participant_id
            ORDER BY stress DESC NULLS LAST, record_id) AS INTEGER) END AS stress_rank
FROM r
