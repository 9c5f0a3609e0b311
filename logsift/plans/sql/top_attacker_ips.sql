with once as (
  select * from journal_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), j as (
  select host, landed_at, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc,
    nullif(regexp_extract(trim(value, @WSCHARS@), 'from ([0-9.]+)', 1), '') as src_ip
  from once
), f as (
  select * from j
  where src_ip is not null and (case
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
    else 'system' end) in ('ssh_failed_login', 'ssh_invalid_user')
), per_ip as (
  select src_ip, count(*) as failures, count(distinct host) as hosts, min(landed_at) as first_seen,
    max(landed_at) as last_seen
  from f group by src_ip
)
select cast(row_number() over (order by failures desc, src_ip) as integer) as rank,
  src_ip, failures, hosts, first_seen, last_seen
from per_ip
qualify rank <= 20
