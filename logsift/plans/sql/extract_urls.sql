select line_id, nullif(regexp_extract(command, '(https?://[^@WS@]+)', 1), '') as url
from (select line_id, trim(value, @WSCHARS@) as command from shell_lines)
where length(command) > 0
