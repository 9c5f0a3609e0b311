with a as (select line_id, trim(value, @WSCHARS@) as raw from audit_lines)
select line_id, regexp_extract(raw, 'type=([A-Z_]+)', 1) as record_type,
  lower(regexp_extract(raw, 'type=([A-Z_]+)', 1)) as event_type,
  nullif(regexp_extract(raw, 'msg=audit\([0-9.]+:([0-9]+)\)', 1), '') as audit_event_id,
  nullif(regexp_extract(raw, 'msg=audit\([0-9]+\.[0-9]+:([0-9]+)\)', 1), '') as audit_event_id_lenient
from a
where regexp_extract(raw, 'type=([A-Z_]+)', 1) <> ''
