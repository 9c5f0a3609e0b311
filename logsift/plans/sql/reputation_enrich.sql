with j as (
  select line_id, landed_at, trim(value, @WSCHARS@) as message, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from journal_lines
), e as (
  select line_id, landed_at, case
    when contains(lc, 'failed password') then 'ssh_failed_login'
    when contains(lc, 'accepted password') then 'ssh_login'
    when contains(lc, 'invalid user') then 'ssh_invalid_user'
    when contains(lc, 'sudo') then 'sudo_command'
    when contains(lc, 'su:') then 'su_switch'
    when contains(lc, 'new session') then 'session_open'
    when contains(lc, 'removed session') then 'session_close'
    when contains(lc, 'segfault') then 'segfault'
    when contains(lc, 'oom') or contains(lc, 'out of memory') then 'oom_killer'
    when contains(lc, 'iptables') or contains(lc, 'ufw') then 'firewall'
    when contains(lc, 'docker') or contains(lc, 'podman') then 'container'
    when contains(lc, 'systemd') then 'systemd'
    else 'system' end as event_type,
    nullif(regexp_extract(message, 'from ([0-9.]+)', 1), '') as src_ip
  from j
), m as (
  select e.line_id, e.src_ip, e.event_type, r.list_name, r.category, r.score
  from e left join ip_reputation r
    on trim(r.ip) = e.src_ip and r.listed_at <= e.landed_at and (r.expires_at is null or e.landed_at < r.expires_at)
  where e.src_ip is not null
)
select line_id, src_ip, event_type, count(distinct list_name) as n_lists, max(score) as max_score,
  coalesce(list_sort(list_distinct(list(category) filter (where category is not null))), []) as categories
from m
group by line_id, src_ip, event_type
