"""Column functions: strict time parsing, UTC formatting, text sizes."""

from callscope.functions.times import (
    day_key,
    day_start_ms,
    epoch_ms,
    format_call_time,
    format_write_time,
    ms_to_utc,
    parse_log_time,
    shift_ms,
    strict_int,
    utc_to_ms,
)
from callscope.functions.text import utf8_bytes, code_points
