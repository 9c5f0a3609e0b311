with commands as (
  select line_id, host, landed_at, trim(value, @WSCHARS@) as command from linked_shell_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), parts as (
  select line_id, host, landed_at,
    list_filter(list_transform(regexp_split_to_array(command, ';|&&|\|\|?'), lambda x: trim(x, @WSCHARS@)), lambda x: x <> '') as texts
  from commands
), statements as (
  select line_id, host, landed_at, unnest(texts) as text, generate_subscripts(texts, 1) as statement from parts
), worded as (
  select *, regexp_split_to_array(text, '[@WS@]+') as words, lower(text) as lc from statements
), targets as (
  select *, regexp_extract(text, '(https?://[^@WS@]+)', 1) as url,
    coalesce(nullif(regexp_extract(text, '(?:^|[@WS@])-[oO][@WS@]+([^@WS@]+)', 1), ''), regexp_extract(text, '(https?://[^@WS@]+)', 1)) as target
  from worded where contains(lc, 'wget ') or contains(lc, 'curl ') or contains(lc, 'fetch ') or contains(lc, 'tftp ')
), downloads as (
  select *, string_split(regexp_extract(target, '^[^?#]*'), '/')[-1] as file from targets where url <> ''
), pairs as (
  select d.line_id, d.statement, u.line_id as use_line_id, u.statement as use_statement, d.host, url, file,
    case when starts_with(u.text, 'chmod') and contains(u.text, '+x') and list_contains(list_transform(u.words, lambda w: string_split(w, '/')[-1]), file) then 'chmod'
         when string_split(u.words[1], '/')[-1] = file then 'execute'
         when u.words[1] in ('sh', 'bash') and string_split(u.words[2], '/')[-1] = file then 'execute' end as use,
    d.landed_at as downloaded_at, u.landed_at as used_at, array_to_string(u.words, ' ') as args
  from downloads d join worded u on u.host = d.host and (u.landed_at, u.line_id, u.statement) > (d.landed_at, d.line_id, d.statement)
    and epoch_us(u.landed_at) - epoch_us(d.landed_at) <= 600000000
  where file <> ''
), audit_once as (
  select *, make_timestamp(try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 1) as bigint) * 1000000
      + try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 2) as bigint) * 1000) as made_at,
    try_cast(regexp_extract(value, 'msg=audit\([0-9]+\.[0-9]{3}:([0-9]+)\)', 1) as bigint) as serial
  from linked_audit_lines where regexp_extract(value, 'type=([A-Z_]+)', 1) = 'EXECVE'
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), events as (
  select host, made_at, serial,
    (with c as (select unnest(list_distinct(regexp_extract_all(value, 'a([0-9]+)=', 1))) as i)
     select string_agg(v, ' ' order by try_cast(i as hugeint))
     from (select i, nullif(regexp_extract(value, 'a' || i || '="([^"]+)"', 1), '') as v from c
           where (i = '0' or i not like '0%')
             and try_cast(i as hugeint) < try_cast(regexp_extract(value, 'argc=([0-9]+)', 1) as hugeint))
     where v is not null) as args
  from audit_once where serial is not null
  qualify row_number() over (partition by host, origin, made_at, serial order by byte_offset) = 1
)
select line_id, statement, use_line_id, use_statement, p.host, url, file, use, downloaded_at, used_at, serial
from pairs p left join events e on e.host = p.host and e.args = p.args and abs(epoch_us(made_at) - epoch_us(used_at)) <= 300000000
where use is not null
qualify row_number() over (partition by line_id, statement, use_line_id, use_statement order by abs(epoch_us(made_at) - epoch_us(used_at)), serial) = 1
