with j as (select line_id, host, origin, byte_offset, landed_at, trim(value, @WSCHARS@) as message,
    lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from journal_lines)
select line_id, case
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
    else 'system' end as event_type
from j
