with j as (select line_id, host, origin, byte_offset, landed_at, trim(value, @WSCHARS@) as message,
    lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from journal_lines)
select line_id, case
    when contains(lc, 'failed') or contains(lc, 'failure') or contains(lc, 'denied') or contains(lc, 'segfault')
      or contains(lc, 'panic') or contains(lc, 'oom') or contains(lc, 'attack') or contains(lc, 'invalid user')
      or contains(lc, 'authentication failure') then 'critical'
    when contains(lc, 'sudo') or contains(lc, 'iptables') or contains(lc, 'ufw') or contains(lc, 'firewalld')
      or contains(lc, 'refused') then 'warning'
    else 'info' end as severity
from j
