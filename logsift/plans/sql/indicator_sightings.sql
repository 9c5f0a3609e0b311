with commands as (
  select trim(value, @WSCHARS@) as command, lower(trim(value, @WSCHARS@)) as lc,
    regexp_extract(trim(value, @WSCHARS@), '(?i)https?://[^@WS@]+') as url
  from linked_shell_lines
), graded as (
  select lc, regexp_extract(url, '://([^/:]*)', 1) as url_host,
    regexp_matches(lc, 'wget |curl |fetch |tftp ') or (not regexp_matches(lc, '/bin/sh|/bin/bash|sh -i|bash -i')
      and regexp_matches(lc, 'sudo |su |chmod \+s|setcap |crontab|/etc/cron|\.ssh/authorized_keys|systemctl enable|@reboot')) as critical
  from commands
), known as (
  select lower(trim(ip, @WSCHARS@)) as indicator from ip_reputation
  union select lower(url_host) from graded where contains(url_host, '.')
  union select lc from graded where critical
), texts as (
  select host, enqueued_at, lower(message) as text from envelopes
), found as (
  select indicator, host, enqueued_at from texts join known on contains(text, indicator)
  where indicator <> '' and regexp_matches(text, '(^|[^a-z0-9_.-]|(^|[^a-z0-9])\.)' || regexp_escape(indicator) || '($|[^a-z0-9_.-]|\.($|[^a-z0-9]))')
)
select indicator, count(*) as envelopes, count(distinct host) as hosts, min(enqueued_at) as first_at, max(enqueued_at) as last_at
from found group by all
