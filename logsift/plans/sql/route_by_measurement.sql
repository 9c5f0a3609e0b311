with m as (
  select msg_id, received_at,
    case when json_valid(payload) and json_type(payload) = 'OBJECT'
         then json_extract_string(payload, '$.measurement') end as measurement
  from broker_messages
)
select msg_id, received_at, measurement,
  case when measurement is null then null
       when measurement = 'bash_history' then 'host/commands/bash'
       when measurement = 'auditd_log' then 'host/security/auditd'
       when measurement = 'systemd-journald' then 'host/system/journal'
       else 'host/unknown' end as topic
from m
