with once as (
  select * from audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), r as (
  select host, regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type,
    date_trunc('hour', landed_at) as hour
  from once
), c as (
  select host, record_type, hour, count(*) as n, epoch_us(hour) // 3600000000 as h
  from r where record_type <> '' group by host, record_type, hour
), b as (
  select *,
    coalesce(sum(n) over (partition by host, record_type order by h
                          range between 24 preceding and 1 preceding), 0) / 24.0 as baseline,
    coalesce(lead(h) over (partition by host, record_type order by h), max(h) over () + 1) - h - 1 as quiet_hours_after
  from c
)
select host, record_type, hour, n, baseline,
  case when baseline > 0 then n / baseline end as ratio, quiet_hours_after
from b
