with a as (select line_id, trim(value, @WSCHARS@) as raw from audit_lines)
select line_id,
  try_cast(nullif(regexp_extract(raw, 'uid=([0-9]+)', 1), '') as bigint) as uid,
  try_cast(nullif(regexp_extract(raw, 'auid=([0-9]+)', 1), '') as bigint) as auid,
  try_cast(nullif(regexp_extract(raw, 'pid=([0-9]+)', 1), '') as bigint) as pid,
  try_cast(nullif(regexp_extract(raw, 'ppid=([0-9]+)', 1), '') as bigint) as ppid,
  try_cast(nullif(regexp_extract(raw, 'syscall=([0-9]+)', 1), '') as bigint) as syscall,
  nullif(regexp_extract(raw, 'exe="([^"]+)"', 1), '') as exe,
  nullif(regexp_extract(raw, 'comm="([^"]+)"', 1), '') as comm,
  nullif(regexp_extract(raw, 'cwd="([^"]+)"', 1), '') as cwd,
  nullif(regexp_extract(raw, 'name="([^"]+)"', 1), '') as path,
  nullif(regexp_extract(raw, 'key="([^"]+)"', 1), '') as key,
  nullif(regexp_extract(raw, 'addr=([^@WS@]+)', 1), '') as addr,
  nullif(regexp_extract(raw, 'terminal=([^@WS@]+)', 1), '') as terminal,
  nullif(regexp_extract(raw, 'success=([^@WS@]+)', 1), '') as success
from a
where regexp_extract(raw, 'type=([A-Z_]+)', 1) <> ''
