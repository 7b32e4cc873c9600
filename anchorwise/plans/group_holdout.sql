-- A quarter of training participants held out, retried until both classes are on both sides.
WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), e AS (SELECT episode_id, participant_id, CAST(onset_latency_seconds < 900 AS INTEGER) AS y, CAST(1 + CAST('0x' || substr(md5('42:' || CAST(participant_id AS VARCHAR)), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS fold FROM v),
t AS (SELECT participant_id, max(y) AS has_pos, max(1 - y) AS has_neg FROM e WHERE fold <> 1 GROUP BY participant_id),
m AS (SELECT count(*) AS m FROM t),
a AS (SELECT t.*, g.attempt, row_number() OVER (PARTITION BY g.attempt ORDER BY
             CAST('0x' || substr(md5('43:' || CAST(CAST(g.attempt AS VARCHAR) || ':' || t.participant_id AS VARCHAR)), 1, 8) AS UBIGINT), t.participant_id) AS rk
      FROM t, range(1, 41) g(attempt)),
s AS (SELECT a.*, rk <= ceil(0.25 * m.m) AS val FROM a, m),
ok AS (SELECT attempt FROM s GROUP BY attempt
       HAVING max(CASE WHEN val THEN has_pos END) = 1 AND max(CASE WHEN val THEN has_neg END) = 1
          AND max(CASE WHEN NOT val THEN has_pos END) = 1 AND max(CASE WHEN NOT val THEN has_neg END) = 1),
c AS (SELECT coalesce(min(attempt), 40) AS attempt FROM ok)
SELECT participant_id, CASE WHEN val THEN 'validation' ELSE 'fit' END AS side, CAST(s.attempt AS INTEGER) AS attempt
FROM s JOIN c ON s.attempt = c.attempt
