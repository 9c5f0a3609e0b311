select line_id as id, 'bash' as source, trim(value, @WSCHARS@) as message from shell_lines
union all
select line_id, 'auditd', trim(value, @WSCHARS@) from audit_lines
union all
select line_id, 'journal', trim(value, @WSCHARS@) from journal_lines
union all
select env_id, source, message from envelopes where message is not null
