select line_id, command
from (select line_id, trim(value, @WSCHARS@) as command from shell_lines)
where length(command) > 0
