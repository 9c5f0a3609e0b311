with once as (
  select * from shell_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), c as (
  select host, origin, line_id, landed_at, trim(value, @WSCHARS@) as command, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc
  from once
  where length(trim(value, @WSCHARS@)) > 0
), k as (
  select *,
    case
      when contains(lc, 'wget ') or contains(lc, 'curl ') or contains(lc, 'fetch ') or contains(lc, 'tftp ') then 'download'
      when contains(lc, '/bin/sh') or contains(lc, '/bin/bash') or contains(lc, 'sh -i') or contains(lc, 'bash -i') then 'shell'
      when contains(lc, 'sudo ') or contains(lc, 'su ') or contains(lc, 'chmod +s') or contains(lc, 'setcap ') then 'privilege_escalation'
      when contains(lc, 'crontab') or contains(lc, '/etc/cron') or contains(lc, '.ssh/authorized_keys')
        or contains(lc, 'systemctl enable') or contains(lc, '@reboot') then 'persistence'
      else 'other'
    end as kind
  from c
), g as (
  select *, case when lag(landed_at) over w is null or landed_at - lag(landed_at) over w > interval 30 minute
                 then 1 else 0 end as new_session
  from k window w as (partition by host, origin order by landed_at)
), s as (
  select *, sum(new_session) over (partition by host, origin order by landed_at, new_session desc
                                   rows between unbounded preceding and current row) as sid
  from g
)
select host, origin, min(landed_at) as session_start, max(landed_at) as session_end, count(*) as n_commands,
  count(*) filter (where kind in ('download', 'privilege_escalation', 'persistence')) as n_critical,
  count(*) filter (where kind = 'download') as n_downloads,
  arg_min(command, (landed_at, line_id)) as first_command
from s
group by host, origin, sid
