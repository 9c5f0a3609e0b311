with c as (
  select host, landed_at, trim(value, @WSCHARS@) as command, lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc
  from shell_lines
  where length(trim(value, @WSCHARS@)) > 0
), u as (
  select host, landed_at, nullif(regexp_extract(command, '(https?://[^@WS@]+)', 1), '') as url,
    contains(lc, 'wget ') or contains(lc, 'curl ') or contains(lc, 'fetch ') or contains(lc, 'tftp ') as is_download
  from c
)
select lower(replace(regexp_extract(url, '://([^/:]*)', 1), chr(304), 'i' || chr(775))) as url_host, count(*) as lines, count(distinct host) as hosts,
  count(*) filter (where is_download) as downloads, min(landed_at) as first_seen
from u
where url is not null
group by 1
