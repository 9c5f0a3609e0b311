with c as (
  select host, trim(value, @WSCHARS@) as command, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc
  from shell_lines
  where length(trim(value, @WSCHARS@)) > 0
), k as (
  select host, command,
    case
      when contains(lc, 'wget ') or contains(lc, 'curl ') or contains(lc, 'fetch ') or contains(lc, 'tftp ') then 'download'
      when contains(lc, '/bin/sh') or contains(lc, '/bin/bash') or contains(lc, 'sh -i') or contains(lc, 'bash -i') then 'shell'
      when contains(lc, 'sudo ') or contains(lc, 'su ') or contains(lc, 'chmod +s') or contains(lc, 'setcap ') then 'privilege_escalation'
      when contains(lc, 'crontab') or contains(lc, '/etc/cron') or contains(lc, '.ssh/authorized_keys')
        or contains(lc, 'systemctl enable') or contains(lc, '@reboot') then 'persistence'
      else 'other'
    end as event_type
  from c
)
select 'bash_history/' || event_type || '/critical' as topic,
  nullif(regexp_extract(command, '(https?://[^@WS@]+)', 1), '') as url,
  count(*) as n, count(distinct host) as hosts
from k
where event_type in ('download', 'privilege_escalation', 'persistence')
group by 1, 2
