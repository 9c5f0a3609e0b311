with a as (select line_id, trim(value, @WSCHARS@) as raw from audit_lines)
select line_id,
  try_cast(nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])uid=([0-9]+)', 1), '') as bigint) as uid,
  try_cast(nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])auid=([0-9]+)', 1), '') as bigint) as auid,
  try_cast(nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])pid=([0-9]+)', 1), '') as bigint) as pid,
  try_cast(nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])ppid=([0-9]+)', 1), '') as bigint) as ppid,
  try_cast(nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])syscall=([0-9]+)', 1), '') as bigint) as syscall,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])exe="([^"]+)"', 1), '') as exe,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])comm="([^"]+)"', 1), '') as comm,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])cwd="([^"]+)"', 1), '') as cwd,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])name="([^"]+)"', 1), '') as path,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])key="([^"]+)"', 1), '') as key,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])addr=([^@WS@]+)', 1), '') as addr,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])terminal=([^@WS@]+)', 1), '') as terminal,
  nullif(regexp_extract(raw, '(?:^|[^\pL\pN_-])success=([^@WS@]+)', 1), '') as success
from a
where regexp_extract(raw, 'type=([A-Z_]+)', 1) <> ''
