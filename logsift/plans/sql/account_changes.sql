with once as (
  select * from audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), r as (
  select line_id, host, origin, trim(value, @WSCHARS@) as raw from once
), t as (
  select *, regexp_extract(raw, 'type=([A-Z_]+)', 1) as record_type,
    try_cast(nullif(regexp_extract(raw, '(?:^|[^A-Za-z0-9_])auid=([0-9]+)', 1), '') as bigint) as auid,
    try_cast(regexp_extract(raw, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 1) as bigint) as sec,
    try_cast(regexp_extract(raw, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 2) as bigint) as ms
  from r
)
select line_id, host, origin, record_type,
  make_timestamp(sec * 1000000 + ms * 1000) as event_ts,
  try_cast(nullif(regexp_extract(raw, 'msg=audit\([^)]*:([0-9]+)\)', 1), '') as bigint) as serial,
  auid, auid = 4294967295 as login_unset,
  try_cast(nullif(regexp_extract(raw, '(?:^|[^A-Za-z0-9_])id=([0-9]+)', 1), '') as bigint) as account_id,
  nullif(regexp_extract(raw, '(?:^|[^A-Za-z0-9_])exe="([^"]*)"', 1), '') as exe,
  nullif(regexp_extract(raw, '(?:^|[^A-Za-z0-9_])res=([A-Za-z]+)', 1), '') as result
from t
where record_type in ('ADD_USER', 'DEL_USER', 'ADD_GROUP', 'DEL_GROUP')
