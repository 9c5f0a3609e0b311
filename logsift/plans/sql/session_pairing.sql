with once as (
  select * from journal_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), j as (
  select line_id, host, landed_at, trim(value, @WSCHARS@) as message, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from once
), e as (
  select line_id, host, landed_at, case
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
    nullif(regexp_extract(message, 'user[=@WS@]([a-zA-Z0-9_-]+)', 1), '') as user,
    try_cast(nullif(regexp_extract(lc, 'session[@WS@]+([0-9]+)', 1), '') as bigint) as session_id
  from j
), s as (
  select *, lead(event_type) over w as next_type, lead(landed_at) over w as next_ts
  from e
  where session_id is not null and event_type in ('session_open', 'session_close')
  window w as (partition by host, session_id order by landed_at, line_id)
)
select host, session_id, landed_at as opened_at, line_id as open_line_id, user,
  case when next_type = 'session_close' then next_ts end as closed_at,
  case when next_type = 'session_close' then (epoch_us(next_ts) - epoch_us(landed_at)) / 1e6 end as duration_s
from s where event_type = 'session_open'
