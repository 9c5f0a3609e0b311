select line_id, record_type
from (select line_id, regexp_extract(trim(value, @WSCHARS@), 'type=([A-Z_]+)', 1) as record_type from audit_lines)
where record_type <> ''
