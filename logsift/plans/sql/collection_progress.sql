with rows as (
  select 'bash' as source, * from shell_lines union all by name
  select 'auditd' as source, * from audit_lines union all by name
  select 'journal' as source, * from journal_lines
), ranges as (
  select source, host, origin, byte_offset as start, byte_offset + octet_length(encode(value)) + 1 as stop, landed_at::date as landed_on from rows
), days as (
  select distinct source, host, origin, landed_on as day from ranges
), seen as (
  select source, host, origin, day, start, max(stop) as stop, count(*) as copies
  from days join ranges using (source, host, origin) where landed_on <= day group by all
), reached as (
  select *, coalesce(max(stop) over (partition by source, host, origin, day order by start rows between unbounded preceding and 1 preceding), 0) as before from seen
)
select source, host, origin, day, coalesce(min(before) filter (start > before), max(stop)) as complete_to, max(stop) as read_to,
  coalesce(sum(start - before) filter (start > before), 0) as missing, sum(copies) - count(*) as repeated
from reached group by all
