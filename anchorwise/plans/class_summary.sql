-- Class counts and rates per site and overall.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400),
l AS (SELECT v.participant_id, r.site, CAST(onset_latency_seconds < 900 AS INTEGER) AS y
      FROM v LEFT JOIN (SELECT DISTINCT participant_id, site FROM roster) r USING (participant_id)),
g AS (SELECT 'site' AS scope, site, count(*) AS rows, count(DISTINCT participant_id) AS participants,
             sum(y) AS success_count, sum(1 - y) AS slow_count FROM l GROUP BY site
      UNION ALL
      SELECT 'all', NULL, count(*), count(DISTINCT participant_id), sum(y), sum(1 - y) FROM l)
SELECT scope, site, rows, participants, CAST(success_count AS BIGINT) AS success_count,
       CAST(slow_count AS BIGINT) AS slow_count,
       success_count / rows AS success_rate, slow_count / rows AS slow_rate
FROM g
