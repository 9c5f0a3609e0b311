select env_id, 'generic_log' as measurement, source, 'generic' as event_type, message, enqueued_at as ingest_ts
from envelopes
where source is null or source not in ('bash', 'auditd', 'journal')
