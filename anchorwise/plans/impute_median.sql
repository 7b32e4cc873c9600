-- HRV window means with gaps filled by the training (hashed folds 2-5) median.
WITH s AS (WITH v AS (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400), a AS (SELECT episode_id, participant_id, epoch_us(bedtime_start_timestamp) AS a_us FROM v),
d AS (SELECT DISTINCT participant_id, ts,
             CASE WHEN (CAST(hr AS VARCHAR) = 'nan') THEN NULL ELSE hr END AS hr,
             CASE WHEN (CAST(hrv_rmssd AS VARCHAR) = 'nan') THEN NULL ELSE hrv_rmssd END AS hrv_rmssd,
             CASE WHEN (CAST(hrv_sdnn AS VARCHAR) = 'nan') THEN NULL ELSE hrv_sdnn END AS hrv_sdnn, ingested_at
      FROM hrv_readings),
r AS (SELECT participant_id, epoch_us(ts) AS r_us, hr, hrv_rmssd, hrv_sdnn
      FROM (SELECT *, row_number() OVER (PARTITION BY participant_id, ts
                  ORDER BY ingested_at DESC, hr DESC NULLS LAST, hrv_rmssd DESC NULLS LAST,
                           hrv_sdnn DESC NULLS LAST) AS rn FROM d) WHERE rn = 1),
j AS (SELECT a.episode_id, a.a_us - r.r_us AS age, r.hr, r.hrv_rmssd, r.hrv_sdnn
      FROM a LEFT JOIN r ON a.participant_id = r.participant_id
       AND r.r_us < a.a_us AND r.r_us >= a.a_us - 21600000000)
SELECT j.episode_id,
       count(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN 1 END) AS hrv_1h_count,
       avg(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hr END) AS hrv_1h_hr_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hr END) AS hrv_1h_hr_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hr END) AS hrv_1h_hr_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hr END) AS hrv_1h_hr_max,
       avg(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_rmssd END) AS hrv_1h_rmssd_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_rmssd END) AS hrv_1h_rmssd_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_rmssd END) AS hrv_1h_rmssd_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_rmssd END) AS hrv_1h_rmssd_max,
       avg(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_sdnn END) AS hrv_1h_sdnn_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_sdnn END) AS hrv_1h_sdnn_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_sdnn END) AS hrv_1h_sdnn_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 3600000000) THEN hrv_sdnn END) AS hrv_1h_sdnn_max,
       count(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN 1 END) AS hrv_3h_count,
       avg(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hr END) AS hrv_3h_hr_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hr END) AS hrv_3h_hr_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hr END) AS hrv_3h_hr_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hr END) AS hrv_3h_hr_max,
       avg(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_rmssd END) AS hrv_3h_rmssd_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_rmssd END) AS hrv_3h_rmssd_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_rmssd END) AS hrv_3h_rmssd_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_rmssd END) AS hrv_3h_rmssd_max,
       avg(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_sdnn END) AS hrv_3h_sdnn_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_sdnn END) AS hrv_3h_sdnn_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_sdnn END) AS hrv_3h_sdnn_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 10800000000) THEN hrv_sdnn END) AS hrv_3h_sdnn_max,
       count(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN 1 END) AS hrv_6h_count,
       avg(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hr END) AS hrv_6h_hr_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hr END) AS hrv_6h_hr_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hr END) AS hrv_6h_hr_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hr END) AS hrv_6h_hr_max,
       avg(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_rmssd END) AS hrv_6h_rmssd_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_rmssd END) AS hrv_6h_rmssd_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_rmssd END) AS hrv_6h_rmssd_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_rmssd END) AS hrv_6h_rmssd_max,
       avg(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_sdnn END) AS hrv_6h_sdnn_mean,
       stddev_samp(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_sdnn END) AS hrv_6h_sdnn_std,
       min(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_sdnn END) AS hrv_6h_sdnn_min,
       max(CASE WHEN (j.age > 0 AND j.age <= 21600000000) THEN hrv_sdnn END) AS hrv_6h_sdnn_max
FROM j GROUP BY j.episode_id),
f AS (SELECT s.episode_id, s.hrv_3h_hr_mean, s.hrv_6h_hr_mean,
             CAST(1 + CAST('0x' || substr(md5('42:' || CAST(v.participant_id AS VARCHAR)), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS fold
      FROM s JOIN (SELECT DISTINCT episode_id, participant_id, bedtime_start_timestamp, onset_latency_seconds FROM sleep_episodes WHERE participant_id IS NOT NULL AND bedtime_start_timestamp IS NOT NULL AND onset_latency_seconds IS NOT NULL AND NOT (CAST(onset_latency_seconds AS VARCHAR) = 'nan') AND onset_latency_seconds BETWEEN 0 AND 14400) v USING (episode_id)),
m AS (SELECT coalesce(median(hrv_3h_hr_mean) FILTER (WHERE fold <> 1), 0) AS m3,
             coalesce(median(hrv_6h_hr_mean) FILTER (WHERE fold <> 1), 0) AS m6 FROM f)
SELECT episode_id, coalesce(hrv_3h_hr_mean, m3) AS hrv_3h_hr_mean, coalesce(hrv_6h_hr_mean, m6) AS hrv_6h_hr_mean
FROM f, m
