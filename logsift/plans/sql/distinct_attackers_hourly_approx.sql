with j as (
  select host, date_trunc('hour', landed_at at time zone 'UTC') as hour,
    nullif(regexp_extract(trim(value, @WSCHARS@), 'from ([0-9.]+)', 1), '') as src_ip
  from journal_lines
)
select host, hour, count(distinct src_ip) as approx_sources
from j where src_ip is not null
group by host, hour
