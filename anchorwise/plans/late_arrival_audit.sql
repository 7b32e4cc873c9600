-- Records behind pre-bedtime features that arrived at or after the bedtime, per source and window.
with v as (select distinct on (episode_id) episode_id, participant_id, bedtime_start_timestamp b from sleep_episodes
           where participant_id is not null and bedtime_start_timestamp is not null and onset_latency_seconds between 0 and 14400),
records as (
  select 'hrv_readings' source, participant_id, ts, max(ingested_at) came from hrv_readings group by all
  union all select 'step_counts', participant_id, ts, ingested_at from (select distinct * from step_counts)),
windows as (select unnest([1, 3, 6]) h),
pairs as (
  select r.source, h, episode_id, came >= b late from v join records r using (participant_id), windows where ts < b and ts >= b - to_hours(h)
  union all
  select 'daily_scores', 24, episode_id, came >= b from v
  join (select participant_id, day, max(synced_at) came from daily_scores group by all) d
    on d.participant_id = v.participant_id and d.day = cast(b as date) - 1),
per as (select source, h, episode_id, count(*) n, count(*) filter (late) l from pairs group by all),
every as (select s source, h from (select unnest(['hrv_readings', 'step_counts']) s), windows union all select 'daily_scores', 24)
select source, cast(h as int) window_hours, cast(coalesce(sum(n), 0) as bigint) records, cast(coalesce(sum(l), 0) as bigint) late_records,
       sum(l) / nullif(sum(n), 0) late_share, count(episode_id) episodes, count(*) filter (l > 0) episodes_with_late, count(*) filter (l = n) episodes_all_late
from every left join per using (source, h) group by source, h
