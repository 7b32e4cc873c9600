-- One-hot device model per episode, training vocabulary, mode fill.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), e AS (SELECT episode_id, participant_id, CAST(onset_latency_seconds < 900 AS INTEGER) AS y, CAST(1 + CAST('0x' || substr(md5('42:' || CAST(participant_id AS VARCHAR)), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS fold FROM v),
d AS (SELECT e.episode_id, e.fold, r.device_model FROM e LEFT JOIN (SELECT DISTINCT participant_id, device_model FROM roster) r USING (participant_id)),
mo AS (SELECT device_model AS fill FROM d WHERE fold <> 1 AND device_model IS NOT NULL
       GROUP BY device_model ORDER BY count(*) DESC, device_model LIMIT 1),
fl AS (SELECT d.episode_id, d.fold, coalesce(d.device_model, (SELECT fill FROM mo)) AS v FROM d),
lv AS (SELECT DISTINCT v AS level FROM fl WHERE fold <> 1 AND v IS NOT NULL)
SELECT fl.episode_id, lv.level, CAST(coalesce(fl.v = lv.level, false) AS INTEGER) AS indicator FROM fl, lv
