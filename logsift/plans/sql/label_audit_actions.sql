with a as (select line_id, regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type from audit_lines)
select line_id, record_type,
  case record_type
    when 'EXECVE' then 'process_execution' when 'SYSCALL' then 'syscall' when 'USER_AUTH' then 'authentication'
    when 'USER_LOGIN' then 'login' when 'LOGIN' then 'login' when 'USER_ACCT' then 'account_usage'
    when 'USER_CMD' then 'command_execution' when 'ADD_USER' then 'user_created' when 'DEL_USER' then 'user_deleted'
    when 'ADD_GROUP' then 'group_created' when 'DEL_GROUP' then 'group_deleted'
    when 'SERVICE_START' then 'service_started' when 'SERVICE_STOP' then 'service_stopped'
    when 'CONFIG_CHANGE' then 'configuration_change' when 'AVC' then 'selinux_denied'
    when 'SOCKADDR' then 'network_connection' when 'NETFILTER_CFG' then 'firewall_change'
  end as action
from a
where record_type <> ''
