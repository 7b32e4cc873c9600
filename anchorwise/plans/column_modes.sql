-- Most frequent roster value per column, ties to the smallest text.
SELECT 'site' AS column_name,
       (SELECT site FROM roster WHERE site IS NOT NULL GROUP BY site ORDER BY count(*) DESC, site LIMIT 1) AS mode_value,
       coalesce((SELECT count(*) FROM roster WHERE site IS NOT NULL GROUP BY site ORDER BY count(*) DESC, site LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'device_model' AS column_name,
       (SELECT device_model FROM roster WHERE device_model IS NOT NULL GROUP BY device_model ORDER BY count(*) DESC, device_model LIMIT 1) AS mode_value,
       coalesce((SELECT count(*) FROM roster WHERE device_model IS NOT NULL GROUP BY device_model ORDER BY count(*) DESC, device_model LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'age_band' AS column_name,
       (SELECT age_band FROM roster WHERE age_band IS NOT NULL GROUP BY age_band ORDER BY count(*) DESC, age_band LIMIT 1) AS mode_value,
       coalesce((SELECT count(*) FROM roster WHERE age_band IS NOT NULL GROUP BY age_band ORDER BY count(*) DESC, age_band LIMIT 1), 0) AS mode_count
UNION ALL
SELECT 'cohort' AS column_name,
       (SELECT cohort FROM roster WHERE cohort IS NOT NULL GROUP BY cohort ORDER BY count(*) DESC, cohort LIMIT 1) AS mode_value,
       coalesce((SELECT count(*) FROM roster WHERE cohort IS NOT NULL GROUP BY cohort ORDER BY count(*) DESC, cohort LIMIT 1), 0) AS mode_count
