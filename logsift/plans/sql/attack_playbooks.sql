with recursive sessions as (
  select line_id, host, src_ip,
    list_filter(list_transform(commands, lambda c: regexp_extract(regexp_extract(c, '[^@WS@]+'), '[^/]*$')), lambda p: p <> '') as programs
  from (@intrusion_sessions.sql@)
), picked as (
  select line_id, cast([] as varchar[]) as steps, 0 as last from sessions
  union
  select p.line_id, list_append(steps, programs[i]), i
  from picked p join sessions using (line_id), unnest(range(1, len(programs) + 1)) as u(i) where i > last
), common as (
  select steps, count(distinct line_id) as sessions, count(distinct host) as hosts, count(distinct src_ip) as sources
  from picked join sessions using (line_id) where len(steps) > 1 group by steps
  having count(distinct line_id) >= 5 and count(distinct line_id) * 50 >= (select count(*) from sessions where len(programs) > 0)
), pieces as (
  select distinct list_filter(steps, lambda s, i: i <> k) as steps, sessions from common, unnest(range(1, len(steps) + 1)) as u(k)
)
select array_to_string(steps, ' ') as playbook, len(steps) as steps, sessions, hosts, sources from common c
where not exists (select 1 from pieces p where p.steps = c.steps and p.sessions = c.sessions)
