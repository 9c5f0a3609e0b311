with j as (select line_id, host, origin, byte_offset, landed_at, trim(value, @WSCHARS@) as message,
    lower(replace(trim(value, @WSCHARS@), chr(304), 'i' || chr(775))) as lc from journal_lines)
select line_id, message from j
where (contains(lc, 'ssh') or contains(lc, 'sudo') or contains(lc, 'su') or contains(lc, 'systemd') or contains(lc, 'kernel')
    or contains(lc, 'pam') or contains(lc, 'cron') or contains(lc, 'session') or contains(lc, 'authentication')
    or contains(lc, 'failed password') or contains(lc, 'invalid user') or contains(lc, 'accepted password')
    or contains(lc, 'new session') or contains(lc, 'removed session') or contains(lc, 'segfault') or contains(lc, 'oom')
    or contains(lc, 'iptables') or contains(lc, 'firewalld') or contains(lc, 'ufw') or contains(lc, 'docker')
    or contains(lc, 'podman'))
