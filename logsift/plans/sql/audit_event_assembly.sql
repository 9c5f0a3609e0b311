with once as (
  select * from audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), a as (
  select host, origin, byte_offset, trim(value, @WSCHARS@) as raw,
    regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type
  from once
), r as (
  select host, origin, byte_offset, lower(record_type) as event_type,
    cast(regexp_extract(raw, 'msg=audit\(([0-9]+)\.([0-9]{3}):([0-9]+)\)', 1) as bigint) as sec,
    cast(regexp_extract(raw, 'msg=audit\(([0-9]+)\.([0-9]{3}):([0-9]+)\)', 2) as bigint) as ms,
    try_cast(regexp_extract(raw, 'msg=audit\(([0-9]+)\.([0-9]{3}):([0-9]+)\)', 3) as bigint) as serial,
    nullif(regexp_extract(raw, 'exe="([^"]+)"', 1), '') as exe,
    nullif(regexp_extract(raw, 'comm="([^"]+)"', 1), '') as comm,
    try_cast(nullif(regexp_extract(raw, 'uid=([0-9]+)', 1), '') as bigint) as uid,
    try_cast(nullif(regexp_extract(raw, 'auid=([0-9]+)', 1), '') as bigint) as auid,
    try_cast(nullif(regexp_extract(raw, 'pid=([0-9]+)', 1), '') as bigint) as pid,
    try_cast(nullif(regexp_extract(raw, 'ppid=([0-9]+)', 1), '') as bigint) as ppid,
    nullif(regexp_extract(raw, 'success=([^@WS@]+)', 1), '') as success,
    nullif(regexp_extract(raw, 'cwd="([^"]+)"', 1), '') as cwd,
    nullif(regexp_extract(raw, 'name="([^"]+)"', 1), '') as path,
    (with c as (select unnest(list_distinct(regexp_extract_all(raw, 'a([0-9]+)=', 1))) as i)
     select string_agg(v, ' ' order by try_cast(i as hugeint))
     from (select i, nullif(regexp_extract(raw, 'a' || i || '="([^"]+)"', 1), '') as v from c
           where (i = '0' or i not like '0%')
             and try_cast(i as hugeint) < try_cast(regexp_extract(raw, 'argc=([0-9]+)', 1) as hugeint))
     where v is not null) as args
  from a
  where record_type <> '' and regexp_matches(raw, 'msg=audit\(([0-9]+)\.([0-9]{3}):([0-9]+)\)')
)
select host, origin, serial, make_timestamp(sec * 1000000 + ms * 1000) as event_ts, count(*) as n_records,
  list_sort(list_distinct(list(event_type))) as record_types,
  arg_min(exe, byte_offset) filter (where event_type = 'syscall') as exe,
  arg_min(comm, byte_offset) filter (where event_type = 'syscall') as comm,
  arg_min(uid, byte_offset) filter (where event_type = 'syscall') as uid,
  arg_min(auid, byte_offset) filter (where event_type = 'syscall') as auid,
  arg_min(pid, byte_offset) filter (where event_type = 'syscall') as pid,
  arg_min(ppid, byte_offset) filter (where event_type = 'syscall') as ppid,
  arg_min(success, byte_offset) filter (where event_type = 'syscall') as success,
  arg_min(cwd, byte_offset) filter (where event_type = 'cwd') as cwd,
  arg_min(args, byte_offset) filter (where event_type = 'execve') as args,
  arg_min(path, byte_offset) filter (where event_type = 'path') as path
from r
group by host, origin, sec, ms, serial
