with s as (
  select distinct host, origin,
    try_cast(nullif(regexp_extract(trim(value, @WSCHARS@), 'msg=audit\([0-9.]+:([0-9]+)\)', 1), '') as bigint) as serial
  from audit_lines
  where regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) <> ''
), o as (
  select host, origin, serial, lag(serial) over (partition by host, origin order by serial) as prev
  from s where serial is not null
)
select host, origin, prev as after_serial, serial as before_serial, serial - prev - 1 as missing
from o where serial - prev > 1
