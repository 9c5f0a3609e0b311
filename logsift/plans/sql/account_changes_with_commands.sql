with audit_once as (
  select * from audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), shell_once as (
  select * from shell_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), changes as (
  select line_id, host, lower(regexp_extract(value, 'type=([A-Z_]+)', 1)) as event_type,
    coalesce(
      make_timestamp(try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 1) as bigint) * 1000000
        + try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 2) as bigint) * 1000),
      try_strptime(regexp_extract(value, 'msg=audit\(([0-9/]{10} [0-9:]{8}\.[0-9]{3})', 1), '%m/%d/%Y %H:%M:%S.%g'),
      cast(landed_at as timestamp)) as changed_at,
    try_cast(regexp_extract(value, '(?:^|[^\p{L}\p{N}_\-])auid=([0-9]+)', 1) as bigint) as auid
  from audit_once where regexp_extract(value, 'type=([A-Z_]+)', 1) in ('ADD_USER', 'DEL_USER', 'ADD_GROUP', 'DEL_GROUP')
), commands as (
  select line_id as command_line_id, host, cast(landed_at as timestamp) as landed_at, trim(value, @WSCHARS@) as command
  from shell_once where trim(value, @WSCHARS@) <> '' and trim(value, @WSCHARS@) not like '#%'
)
select line_id, host, event_type, changed_at, auid, command_line_id, command,
  (epoch_us(landed_at) - epoch_us(changed_at)) / 1000000.0::double as seconds
from changes left join commands using (host)
qualify row_number() over (partition by line_id order by abs(epoch_us(landed_at) - epoch_us(changed_at)), landed_at, command_line_id) = 1
