-- Participants dealt into five folds ordered by slow count, size and a seeded hash.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400),
p AS (SELECT participant_id, CAST(sum(CASE WHEN onset_latency_seconds >= 900 THEN 1 ELSE 0 END) AS BIGINT) AS slow_count,
             count(*) AS episodes FROM v GROUP BY participant_id),
o AS (SELECT *, row_number() OVER (ORDER BY slow_count DESC, episodes DESC, CAST('0x' || substr(md5('42:' || CAST(participant_id AS VARCHAR)), 1, 8) AS UBIGINT), participant_id) - 1 AS i FROM p)
SELECT participant_id, slow_count, episodes,
       CAST(CASE WHEN (i // 5) % 2 = 0 THEN i % 5 + 1 ELSE 5 - i % 5 END AS INTEGER) AS fold
FROM o
