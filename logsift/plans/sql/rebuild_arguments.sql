with a as (
  select line_id, trim(value, @WSCHARS@) as raw from audit_lines
  where regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) <> ''
)
select line_id,
  (with c as (select unnest(list_distinct(regexp_extract_all(raw, 'a([0-9]+)=', 1))) as i)
   select string_agg(v, ' ' order by try_cast(i as hugeint))
   from (select i, nullif(regexp_extract(raw, 'a' || i || '="([^"]+)"', 1), '') as v from c
         where (i = '0' or i not like '0%')
           and try_cast(i as hugeint) < try_cast(regexp_extract(raw, 'argc=([0-9]+)', 1) as hugeint))
   where v is not null) as args,
  (with c as (select unnest(list_distinct(regexp_extract_all(raw, 'a([0-9]+)=', 1))) as i)
   select string_agg(v, ' ' order by try_cast(i as hugeint))
   from (select i, nullif(regexp_extract(raw, 'a' || i || '="?([^"@WS@]+)', 1), '') as v from c
         where (i = '0' or i not like '0%')
           and try_cast(i as hugeint) < try_cast(regexp_extract(raw, 'argc=([0-9]+)', 1) as hugeint))
   where v is not null) as args_lenient
from a
