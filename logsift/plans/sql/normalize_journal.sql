with j as (select line_id, host, origin, byte_offset, landed_at, trim(value, @WSCHARS@) as message,
    lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from journal_lines)
select line_id, 'systemd_journald' as measurement, landed_at as ingest_ts,
  case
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
  case
    when contains(lc, 'failed') or contains(lc, 'failure') or contains(lc, 'denied') or contains(lc, 'segfault')
      or contains(lc, 'panic') or contains(lc, 'oom') or contains(lc, 'attack') or contains(lc, 'invalid user')
      or contains(lc, 'authentication failure') then 'critical'
    when contains(lc, 'sudo') or contains(lc, 'iptables') or contains(lc, 'ufw') or contains(lc, 'firewalld')
      or contains(lc, 'refused') then 'warning'
    else 'info' end as severity,
  message,
  nullif(regexp_extract(message, '^([a-zA-Z0-9_.@-]+)', 1), '') as service,
  try_cast(nullif(regexp_extract(message, '\[([0-9]+)\]', 1), '') as bigint) as pid,
  nullif(regexp_extract(message, 'user[=@WS@]([a-zA-Z0-9_-]+)', 1), '') as user,
  nullif(regexp_extract(message, 'from ([0-9.]+)', 1), '') as src_ip,
  try_cast(nullif(regexp_extract(lc, 'session[@WS@]+([0-9]+)', 1), '') as bigint) as session_id
from j
