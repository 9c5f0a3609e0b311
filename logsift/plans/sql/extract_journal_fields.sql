with j as (select line_id, host, origin, byte_offset, landed_at, trim(value, @WSCHARS@) as message,
    lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from journal_lines)
select line_id,
  nullif(regexp_extract(message, '^([a-zA-Z0-9_.@-]+)', 1), '') as service,
  try_cast(nullif(regexp_extract(message, '\[([0-9]+)\]', 1), '') as bigint) as pid,
  nullif(regexp_extract(message, 'user[=@WS@]([a-zA-Z0-9_-]+)', 1), '') as user,
  nullif(regexp_extract(message, 'from ([0-9.]+)', 1), '') as src_ip,
  try_cast(nullif(regexp_extract(lc, 'session[@WS@]+([0-9]+)', 1), '') as bigint) as session_id
from j
