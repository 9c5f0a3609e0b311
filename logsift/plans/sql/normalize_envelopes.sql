with e as (
  select env_id, host, source, enqueued_at, trim(coalesce(message, ''), @WSCHARS@) as m,
    lower(replace(trim(coalesce(message, ''), @WSCHARS@), chr(304), 'i' || chr(775))) as lc,
    regexp_extract(trim(coalesce(message, ''), @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type
  from envelopes
  where source in ('bash', 'auditd', 'journal')
), sh as (
  select env_id, host, source, enqueued_at, m, case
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
    end as event_type from e where source = 'bash' and length(m) > 0
)
select env_id, host, 'bash_history' as measurement, source, enqueued_at as ingest_ts, event_type,
  case when event_type in ('download', 'privilege_escalation', 'persistence') then 'critical'
       when event_type in ('shell', 'network') then 'warning' else 'info' end as severity,
  null as action, null as audit_event_id, null as service, m as command,
  nullif(regexp_extract(m, '(https?://[^@WS@]+)', 1), '') as url, null as message, null as raw,
  null::bigint as pid, null as user, null as src_ip, null as args
from sh
union all
select env_id, host, 'auditd_log', source, enqueued_at, lower(record_type),
  case when record_type in ('EXECVE', 'USER_AUTH', 'USER_LOGIN', 'ANOM_LOGIN_FAILURES', 'ANOM_PROMISCUOUS', 'AVC',
                            'ADD_USER', 'DEL_USER', 'NETFILTER_CFG', 'CONFIG_CHANGE') then 'high'
       when record_type in ('SYSCALL', 'USER_CMD', 'SERVICE_START', 'SERVICE_STOP', 'LOGIN') then 'medium'
       else 'info' end,
  case record_type
    when 'EXECVE' then 'process_execution' when 'SYSCALL' then 'syscall' when 'USER_AUTH' then 'authentication'
    when 'USER_LOGIN' then 'login' when 'LOGIN' then 'login' when 'USER_ACCT' then 'account_usage'
    when 'USER_CMD' then 'command_execution' when 'ADD_USER' then 'user_created' when 'DEL_USER' then 'user_deleted'
    when 'ADD_GROUP' then 'group_created' when 'DEL_GROUP' then 'group_deleted'
    when 'SERVICE_START' then 'service_started' when 'SERVICE_STOP' then 'service_stopped'
    when 'CONFIG_CHANGE' then 'configuration_change' when 'AVC' then 'selinux_denied'
    when 'SOCKADDR' then 'network_connection' when 'NETFILTER_CFG' then 'firewall_change'
  end,
  nullif(regexp_extract(m, 'msg=audit\([0-9.]+:([0-9]+)\)', 1), ''), null, null, null, null, m,
  try_cast(nullif(regexp_extract(m, 'pid=([0-9]+)', 1), '') as bigint), null, null,
  (with c as (select unnest(list_distinct(regexp_extract_all(m, 'a([0-9]+)=', 1))) as i)
   select string_agg(v, ' ' order by try_cast(i as hugeint))
   from (select i, nullif(regexp_extract(m, 'a' || i || '="([^"]+)"', 1), '') as v from c
         where (i = '0' or i not like '0%')
           and try_cast(i as hugeint) < try_cast(regexp_extract(m, 'argc=([0-9]+)', 1) as hugeint))
   where v is not null)
from e where source = 'auditd' and record_type <> ''
union all
select env_id, host, 'systemd_journald', source, enqueued_at, case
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
    else 'system' end,
  case
    when contains(lc, 'failed') or contains(lc, 'failure') or contains(lc, 'denied') or contains(lc, 'segfault')
      or contains(lc, 'panic') or contains(lc, 'oom') or contains(lc, 'attack') or contains(lc, 'invalid user')
      or contains(lc, 'authentication failure') then 'critical'
    when contains(lc, 'sudo') or contains(lc, 'iptables') or contains(lc, 'ufw') or contains(lc, 'firewalld')
      or contains(lc, 'refused') then 'warning'
    else 'info' end,
  null, null, nullif(regexp_extract(m, '^([a-zA-Z0-9_.@-]+)', 1), ''), null, null, m, null,
  try_cast(nullif(regexp_extract(m, '\[([0-9]+)\]', 1), '') as bigint),
  nullif(regexp_extract(m, 'user[=@WS@]([a-zA-Z0-9_-]+)', 1), ''),
  nullif(regexp_extract(m, 'from ([0-9.]+)', 1), ''), null
from e where source = 'journal'
