with sh as (
  select host, origin, landed_at, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc
  from shell_lines where length(trim(value, @WSCHARS@)) > 0
), au as (
  select host, origin, landed_at, regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type
  from audit_lines
), jo as (
  select host, origin, landed_at, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc
  from journal_lines
), ev as (
  select host, origin, landed_at, 'bash_history' as measurement,
    case when (case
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
    end) in ('download', 'privilege_escalation', 'persistence') then 'critical'
         when (case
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
    end) in ('shell', 'network') then 'warning' else 'info' end as severity
  from sh
  union all
  select host, origin, landed_at, 'auditd_log', case when record_type in ('EXECVE', 'USER_AUTH', 'USER_LOGIN', 'ANOM_LOGIN_FAILURES', 'ANOM_PROMISCUOUS', 'AVC',
                            'ADD_USER', 'DEL_USER', 'NETFILTER_CFG', 'CONFIG_CHANGE') then 'high'
       when record_type in ('SYSCALL', 'USER_CMD', 'SERVICE_START', 'SERVICE_STOP', 'LOGIN') then 'medium'
       else 'info' end from au where record_type <> ''
  union all
  select host, origin, landed_at, 'systemd_journald', case
    when contains(lc, 'failed') or contains(lc, 'failure') or contains(lc, 'denied') or contains(lc, 'segfault')
      or contains(lc, 'panic') or contains(lc, 'oom') or contains(lc, 'attack') or contains(lc, 'invalid user')
      or contains(lc, 'authentication failure') then 'critical'
    when contains(lc, 'sudo') or contains(lc, 'iptables') or contains(lc, 'ufw') or contains(lc, 'firewalld')
      or contains(lc, 'refused') then 'warning'
    else 'info' end from jo
)
select host,
  count(*) filter (where measurement = 'bash_history') as shell_events,
  count(*) filter (where measurement = 'auditd_log') as audit_events,
  count(*) filter (where measurement = 'systemd_journald') as journal_events,
  count(*) filter (where severity = 'critical') as critical,
  count(*) filter (where severity = 'high') as high,
  count(distinct origin) as origins, min(landed_at) as first_ingest, max(landed_at) as last_ingest
from ev group by host
