-- Copies of each training row after oversampling the minority class to 0.667 of the majority.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), e AS (SELECT episode_id, participant_id, CAST(onset_latency_seconds < 900 AS INTEGER) AS y, CAST(1 + CAST('0x' || substr(md5('42:' || CAST(participant_id AS VARCHAR)), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS fold FROM v),
t AS (SELECT * FROM e WHERE fold <> 1),
c AS (SELECT CASE WHEN sum(y) < sum(1 - y) THEN 1 ELSE 0 END AS min_label,
             least(sum(y), sum(1 - y)) AS k, greatest(sum(y), sum(1 - y)) AS mm FROM t),
c2 AS (SELECT *, CAST(floor(0.667 * mm) AS BIGINT) AS target FROM c),
r AS (SELECT t.episode_id, t.y, c2.*, row_number() OVER (PARTITION BY t.y = c2.min_label
             ORDER BY CAST('0x' || substr(md5('42:' || CAST(t.episode_id AS VARCHAR)), 1, 8) AS UBIGINT), t.episode_id) AS rn FROM t, c2)
SELECT episode_id, y AS label,
       CAST(CASE WHEN y = min_label AND k > 0 AND k < target
                 THEN target // k + CASE WHEN rn <= target % k THEN 1 ELSE 0 END ELSE 1 END AS INTEGER) AS copies
FROM r
