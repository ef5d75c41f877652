"""Default parameters of the jobs.

Reports are evaluated as of a fixed clock so that reruns agree; callers
pass their own ``as_of`` in production. The default window spans midnight
so that the day boundary is exercised.
"""

DEFAULT_AS_OF = "2026-03-01 03:17:00"
DEFAULT_HOURS = 6
DEFAULT_TOP_K = 20

# Lookup parameters.
DEFAULT_USER_ID = 1001
DEFAULT_DOMAIN = "media.commonshelf.example"
DEFAULT_START_DATE = "2026-02-28"
DEFAULT_END_DATE = "2026-03-01"

# Start of the captured span, used by jobs that scan hour by hour.
SPAN_START = "2026-02-27 00:00:00"
SPAN_END = "2026-03-03 00:00:00"

# Number of partitions of the message log written by the jobs.
LOG_PARTITIONS = 6
