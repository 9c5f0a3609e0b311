select line_id,
  case when contains(line, ' ') then split_part(split_part(line, ' ', 1), ',', 1) end as measurement
from lp_lines
