with once as (
  select * from audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), s as (
  select host, lower(regexp_extract(value, 'saddr=([0-9A-Fa-f]*)', 1)) as a,
    coalesce(
      make_timestamp(try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 1) as bigint) * 1000000
        + try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 2) as bigint) * 1000),
      try_strptime(regexp_extract(value, 'msg=audit\(([0-9/]{10} [0-9:]{8}\.[0-9]{3})', 1), '%m/%d/%Y %H:%M:%S.%g'),
      cast(landed_at as timestamp)) as made_at
  from once where regexp_extract(value, 'type=([A-Z_]+)', 1) = 'SOCKADDR'
), d as (
  select host, made_at, cast('0x' || a[5:8] as integer) as port,
    case when a like '0200%'
      then concat_ws('.', cast('0x' || a[9:10] as integer), cast('0x' || a[11:12] as integer), cast('0x' || a[13:14] as integer), cast('0x' || a[15:16] as integer))
      else concat_ws(':', a[17:20], a[21:24], a[25:28], a[29:32], a[33:36], a[37:40], a[41:44], a[45:48]) end as address
  from s where (a like '0200%' and length(a) >= 16) or (a like '0a00%' and length(a) >= 48)
)
select address, port, count(*) as connections, count(distinct host) as hosts, min(made_at) as first_at, max(made_at) as last_at
from d group by address, port
