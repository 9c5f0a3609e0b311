with recursive audit_once as (
  select *, regexp_extract(value, 'type=([A-Z_]+)', 1) as kind,
    make_timestamp(try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 1) as bigint) * 1000000
      + try_cast(regexp_extract(value, 'msg=audit\(([0-9]+)\.([0-9]{3}):', 2) as bigint) * 1000) as made_at,
    try_cast(regexp_extract(value, 'msg=audit\([0-9]+\.[0-9]{3}:([0-9]+)\)', 1) as bigint) as serial,
    try_cast(regexp_extract(value, '(?:^|[^\p{L}\p{N}_\-])ses=([0-9]+)', 1) as bigint) as ses,
    try_cast(regexp_extract(value, '(?:^|[^\p{L}\p{N}_\-])pid=([0-9]+)', 1) as bigint) as pid
  from linked_audit_lines
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), logins as (
  select line_id as login_line_id, host, landed_at, value, regexp_extract(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)', 1) as user,
    regexp_extract(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)', 2) as src_ip
  from linked_journal_lines where regexp_matches(value, 'Accepted [^@WS@]+ for ([^@WS@]+) from ([^@WS@]+)')
  qualify row_number() over (partition by host, origin, byte_offset order by landed_at, line_id) = 1
), starts as (
  select line_id, host, ses, pid, made_at as login_at from audit_once where kind = 'LOGIN' and made_at is not null
), sessions as (
  select s.*, user, src_ip from starts s join logins l on l.host = s.host and contains(l.value, 'sshd[' || s.pid || ']:')
    and abs(epoch_us(landed_at) - epoch_us(login_at)) <= 259200000000
  qualify row_number() over (partition by line_id order by abs(epoch_us(landed_at) - epoch_us(login_at)), login_line_id) = 1
), arguments as (
  select host, origin, byte_offset, made_at, serial,
    (with c as (select unnest(list_distinct(regexp_extract_all(value, 'a([0-9]+)=', 1))) as i)
     select string_agg(v, ' ' order by try_cast(i as hugeint))
     from (select i, nullif(regexp_extract(value, 'a' || i || '="([^"]+)"', 1), '') as v from c
           where (i = '0' or i not like '0%')
             and try_cast(i as hugeint) < try_cast(regexp_extract(value, 'argc=([0-9]+)', 1) as hugeint))
     where v is not null) as args
  from audit_once where kind = 'EXECVE' and serial is not null
  qualify row_number() over (partition by host, origin, made_at, serial order by byte_offset) = 1
), calls as (
  select host, origin, made_at, serial, ses from audit_once where kind = 'SYSCALL' and serial is not null
  qualify row_number() over (partition by host, origin, made_at, serial order by byte_offset) = 1
), owned as (
  select s.line_id, a.made_at, a.serial, a.origin, args
  from arguments a join calls c using (host, origin, made_at, serial)
    join starts s on s.host = a.host and s.ses = c.ses and s.login_at <= a.made_at
  where args is not null
  qualify row_number() over (partition by a.host, a.origin, a.made_at, a.serial order by s.login_at desc, s.line_id) = 1
), moves as (
  select o.line_id as parent, p.host as source_host, p.login_at as began_at, made_at, serial, unnest(regexp_extract_all(args, '[0-9.]+')) as address
  from owned o join sessions p using (line_id) where regexp_extract(args, '^[^@WS@]*') in ('ssh', 'scp')
), parents as (
  select s.line_id, m.parent from sessions s
    join host_addresses h on h.address = s.src_ip and h.valid_from <= s.login_at and (h.valid_to is null or s.login_at < h.valid_to)
    join moves m on m.source_host = h.host and m.began_at < s.login_at and abs(epoch_us(made_at) - epoch_us(s.login_at)) <= 300000000
    join host_addresses t on t.address = m.address and t.host = s.host and t.valid_from <= made_at and (t.valid_to is null or made_at < t.valid_to)
  qualify row_number() over (partition by s.line_id order by abs(epoch_us(made_at) - epoch_us(s.login_at)), serial, m.parent) = 1
), chains as (
  select s.line_id, s.host, login_at, null::bigint as parent_line_id, s.line_id as entry_line_id, src_ip as entry_src_ip, 0::bigint as hops, [s.host] as path
  from sessions s anti join parents using (line_id)
  union all
  select s.line_id, s.host, s.login_at, c.line_id, entry_line_id, entry_src_ip, hops + 1, list_append(path, s.host)
  from chains c join parents p on p.parent = c.line_id join sessions s on s.line_id = p.line_id
)
select * from chains
