with logins as (
  select line_id, host, landed_at as login_at, regexp_extract(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)', 1) as user,
    regexp_extract(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)', 2) as src_ip
  from linked_journal_lines where regexp_matches(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)')
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), shell_lines as (
  select * from linked_shell_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), commands as (
  select s.line_id as command_id, s.host, s.origin, s.landed_at, event_type, severity
  from shell_lines s join (@normalize_shell.sql@) n on n.line_id = s.line_id
), owned as (
  select l.*, c.* exclude (host, origin)
  from commands c join logins l on l.host = c.host and l.login_at <= c.landed_at
    and c.origin = case when l.user = 'root' then '/root/.bash_history' else '/home/' || l.user || '/.bash_history' end
  qualify row_number() over (partition by command_id order by login_at desc, line_id) = 1
)
select line_id, host, user, src_ip, login_at, count(*) filter (where severity = 'critical') as critical,
  min(landed_at) filter (where event_type = 'download') as download_at,
  min(landed_at) filter (where event_type = 'privilege_escalation') as privilege_at,
  min(landed_at) filter (where event_type = 'persistence') as persistence_at
from owned where epoch_us(landed_at) - epoch_us(login_at) <= 3600000000
group by all having count(*) filter (where severity = 'critical') > 0
