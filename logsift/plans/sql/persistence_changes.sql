with shell_once as (
  select line_id, host, landed_at as command_at, trim(value, @WSCHARS@) as command, lower(trim(value, @WSCHARS@)) as lc from linked_shell_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), audit_once as (
  select host, value, nullif(regexp_extract(value, 'name="([^"]+)"', 1), '') as path,
    make_timestamp(try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 1) as bigint) * 1000000
      + try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 2) as bigint) * 1000) as made_at
  from linked_audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), commands as (
  select *, 'cron' as mechanism from shell_once where contains(lc, 'crontab') or contains(lc, '/etc/cron')
  union all select *, 'authorized_keys' from shell_once where contains(lc, 'authorized_keys')
  union all select *, 'systemd' from shell_once where contains(lc, 'systemctl enable')
), touched as (
  select * from audit_once where regexp_extract(value, 'type=([A-Z_]+)', 1) = 'PATH' and path is not null and made_at is not null
), records as (
  select *, 'cron' as mechanism from touched where starts_with(path, '/var/spool/cron/') or starts_with(path, '/etc/cron')
  union all select *, 'authorized_keys' from touched where ends_with(path, '/authorized_keys')
  union all select *, 'systemd' from touched where starts_with(path, '/etc/systemd/system/')
)
select c.line_id, c.mechanism, c.host, c.command, c.command_at, count(path) as records,
  coalesce(list_sort(list(distinct path) filter (where path is not null)), []) as paths, min(made_at) as first_touched
from commands c left join records r on r.host = c.host and r.mechanism = c.mechanism
  and abs(epoch_us(made_at) - epoch_us(command_at)) <= 300000000
group by all
