with a as (select line_id, trim(value, @WSCHARS@) as raw from audit_lines)
select line_id,
  nullif(regexp_extract(raw, 'uid="?([^"@WS@]+)', 1), '') as uid,
  nullif(regexp_extract(raw, 'auid="?([^"@WS@]+)', 1), '') as auid,
  nullif(regexp_extract(raw, 'pid="?([^"@WS@]+)', 1), '') as pid,
  nullif(regexp_extract(raw, 'ppid="?([^"@WS@]+)', 1), '') as ppid,
  nullif(regexp_extract(raw, 'syscall="?([^"@WS@]+)', 1), '') as syscall,
  nullif(regexp_extract(raw, 'exe="?([^"@WS@]+)', 1), '') as exe,
  nullif(regexp_extract(raw, 'comm="?([^"@WS@]+)', 1), '') as comm,
  nullif(regexp_extract(raw, 'cwd="?([^"@WS@]+)', 1), '') as cwd,
  nullif(regexp_extract(raw, 'name="?([^"@WS@]+)', 1), '') as path,
  nullif(regexp_extract(raw, 'key="?([^"@WS@]+)', 1), '') as key,
  nullif(regexp_extract(raw, 'addr="?([^"@WS@]+)', 1), '') as addr,
  nullif(regexp_extract(raw, 'terminal="?([^"@WS@]+)', 1), '') as terminal,
  nullif(regexp_extract(raw, 'success="?([^"@WS@]+)', 1), '') as success
from a
where regexp_extract(raw, 'type=([A-Z_]+)', 1) <> ''
