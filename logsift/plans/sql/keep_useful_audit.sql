with a as (select line_id, regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type from audit_lines)
select line_id, record_type
from a
where record_type in ('SYSCALL', 'EXECVE', 'CWD', 'PATH', 'USER_AUTH', 'USER_LOGIN', 'USER_ACCT', 'CRED_ACQ',
  'CRED_DISP', 'ADD_USER', 'DEL_USER', 'ADD_GROUP', 'DEL_GROUP', 'SOCKADDR', 'NETFILTER_CFG', 'SERVICE_START',
  'SERVICE_STOP', 'CONFIG_CHANGE', 'AVC', 'USER_CMD', 'ANOM_LOGIN_FAILURES', 'ANOM_PROMISCUOUS', 'ANOM_ABEND', 'LOGIN')
