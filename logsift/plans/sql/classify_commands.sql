with c as (
  select line_id, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc
  from shell_lines
  where length(trim(value, @WSCHARS@)) > 0
)
select line_id,
  case
    when contains(lc, 'wget ') or contains(lc, 'curl ') or contains(lc, 'fetch ') or contains(lc, 'tftp ') then 'download'
    when contains(lc, '/bin/sh') or contains(lc, '/bin/bash') or contains(lc, 'sh -i') or contains(lc, 'bash -i') then 'shell'
    when contains(lc, 'sudo ') or contains(lc, 'su ') or contains(lc, 'chmod +s') or contains(lc, 'setcap ') then 'privilege_escalation'
    when contains(lc, 'crontab') or contains(lc, '/etc/cron') or contains(lc, '.ssh/authorized_keys')
      or contains(lc, 'systemctl enable') or contains(lc, '@reboot') then 'persistence'
    when contains(lc, 'whoami') or contains(lc, 'id') or contains(lc, 'uname') or contains(lc, 'hostname')
      or contains(lc, 'ifconfig') or contains(lc, 'ip a') or contains(lc, 'netstat') or contains(lc, 'ss ')
      or contains(lc, 'ps aux') or contains(lc, 'history') then 'recon'
    when contains(lc, 'ssh ') or contains(lc, 'scp ') or contains(lc, 'nc ') or contains(lc, 'ncat ') or contains(lc, 'telnet ') then 'network'
    else 'command'
  end as event_type
from c
