with shell_once as (
  select * from linked_shell_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), journal_once as (
  select * from linked_journal_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), commands as (
  select line_id, host, landed_at, trim(value, @WSCHARS@) as command
  from shell_once where regexp_extract(trim(value, @WSCHARS@), '^[^@WS@]*') in ('ssh', 'scp')
), named as (
  select *, unnest(regexp_extract_all(command, '[0-9.]+')) as address from commands
), moves as (
  select distinct c.line_id, c.host as source_host, a.host as target_host, c.command, c.landed_at as command_at
  from named c join host_addresses a on a.address = c.address and a.host <> c.host
    and a.valid_from <= c.landed_at and (a.valid_to is null or c.landed_at < a.valid_to)
), logins as (
  select distinct j.line_id as login_line_id, j.host as target_host, a.host as source_host, j.landed_at as login_at,
    regexp_extract(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)', 1) as login_user
  from journal_once j join host_addresses a
    on a.address = regexp_extract(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)', 2)
    and a.valid_from <= j.landed_at and (a.valid_to is null or j.landed_at < a.valid_to)
)
select m.line_id, m.source_host, m.target_host, command, command_at, login_line_id, login_user, login_at
from moves m left join logins l on l.source_host = m.source_host and l.target_host = m.target_host
  and abs(epoch_us(login_at) - epoch_us(command_at)) <= 300000000
qualify row_number() over (partition by m.line_id, m.target_host order by abs(epoch_us(login_at) - epoch_us(command_at)), login_line_id) = 1
