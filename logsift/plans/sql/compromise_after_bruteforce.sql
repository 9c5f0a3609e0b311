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
    nullif(regexp_extract(message, 'from ([0-9.]+)', 1), '') as src_ip
  from j
)
select l.line_id, l.host, l.src_ip, l.user, l.landed_at as login_at, count(*) as failures,
  min(f.landed_at) as first_failure
from e l join e f
  on f.host = l.host and f.src_ip = l.src_ip and f.event_type = 'ssh_failed_login'
  and f.landed_at >= l.landed_at - interval 3600 second and f.landed_at < l.landed_at
where l.event_type = 'ssh_login' and l.src_ip is not null
group by l.line_id, l.host, l.src_ip, l.user, l.landed_at
having count(*) >= 3
