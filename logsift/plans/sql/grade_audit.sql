with a as (select line_id, regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type from audit_lines)
select line_id, record_type,
  case when record_type in ('EXECVE', 'USER_AUTH', 'USER_LOGIN', 'ANOM_LOGIN_FAILURES', 'ANOM_PROMISCUOUS', 'AVC',
                            'ADD_USER', 'DEL_USER', 'NETFILTER_CFG', 'CONFIG_CHANGE') then 'high'
       when record_type in ('SYSCALL', 'USER_CMD', 'SERVICE_START', 'SERVICE_STOP', 'LOGIN') then 'medium'
       else 'info' end as severity
from a
where record_type <> ''
