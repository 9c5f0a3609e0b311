with a as (
  select line_id, landed_at, trim(value, @WSCHARS@) as raw,
    regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type
  from audit_lines
)
select line_id, 'auditd_log' as measurement, landed_at as ingest_ts,
  lower(record_type) as event_type,
  case when record_type in ('EXECVE', 'USER_AUTH', 'USER_LOGIN', 'ANOM_LOGIN_FAILURES', 'ANOM_PROMISCUOUS', 'AVC',
                            'ADD_USER', 'DEL_USER', 'NETFILTER_CFG', 'CONFIG_CHANGE') then 'high'
       when record_type in ('SYSCALL', 'USER_CMD', 'SERVICE_START', 'SERVICE_STOP', 'LOGIN') then 'medium'
       else 'info' end as severity,
  case record_type
    when 'EXECVE' then 'process_execution' when 'SYSCALL' then 'syscall' when 'USER_AUTH' then 'authentication'
    when 'USER_LOGIN' then 'login' when 'LOGIN' then 'login' when 'USER_ACCT' then 'account_usage'
    when 'USER_CMD' then 'command_execution' when 'ADD_USER' then 'user_created' when 'DEL_USER' then 'user_deleted'
    when 'ADD_GROUP' then 'group_created' when 'DEL_GROUP' then 'group_deleted'
    when 'SERVICE_START' then 'service_started' when 'SERVICE_STOP' then 'service_stopped'
    when 'CONFIG_CHANGE' then 'configuration_change' when 'AVC' then 'selinux_denied'
    when 'SOCKADDR' then 'network_connection' when 'NETFILTER_CFG' then 'firewall_change'
  end as action,
  nullif(regexp_extract(raw, 'msg=audit\([0-9.]+:([0-9]+)\)', 1), '') as audit_event_id,
  raw,
  try_cast(nullif(regexp_extract(raw, 'uid=([0-9]+)', 1), '') as bigint) as uid,
  try_cast(nullif(regexp_extract(raw, 'auid=([0-9]+)', 1), '') as bigint) as auid,
  try_cast(nullif(regexp_extract(raw, 'pid=([0-9]+)', 1), '') as bigint) as pid,
  try_cast(nullif(regexp_extract(raw, 'ppid=([0-9]+)', 1), '') as bigint) as ppid,
  nullif(regexp_extract(raw, 'exe="([^"]+)"', 1), '') as exe,
  nullif(regexp_extract(raw, 'comm="([^"]+)"', 1), '') as comm,
  try_cast(nullif(regexp_extract(raw, 'syscall=([0-9]+)', 1), '') as bigint) as syscall,
  nullif(regexp_extract(raw, 'cwd="([^"]+)"', 1), '') as cwd,
  nullif(regexp_extract(raw, 'addr=([^@WS@]+)', 1), '') as addr,
  nullif(regexp_extract(raw, 'terminal=([^@WS@]+)', 1), '') as terminal,
  nullif(regexp_extract(raw, 'success=([^@WS@]+)', 1), '') as success,
  nullif(regexp_extract(raw, 'name="([^"]+)"', 1), '') as path,
  nullif(regexp_extract(raw, 'key="([^"]+)"', 1), '') as key,
  (with c as (select unnest(list_distinct(regexp_extract_all(raw, 'a([0-9]+)=', 1))) as i)
   select string_agg(v, ' ' order by try_cast(i as hugeint))
   from (select i, nullif(regexp_extract(raw, 'a' || i || '="([^"]+)"', 1), '') as v from c
         where (i = '0' or i not like '0%')
           and try_cast(i as hugeint) < try_cast(regexp_extract(raw, 'argc=([0-9]+)', 1) as hugeint))
   where v is not null) as args
from a
where record_type <> ''
