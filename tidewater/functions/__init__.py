"""Column expressions built only from Spark built-ins (JVM-side, code-generated).

Each function takes and returns ``pyspark.sql.Column`` objects, so it can be
used in ``select``/``where`` of batch and streaming DataFrames alike.
"""

from tidewater.functions.parse import (
    strict_bigint, digits_bigint, strict_int, strict_double_text, strict_timestamp,
    nullify_hive_null,
)
from tidewater.functions.timing import (
    window_end, utc_day, arrival_batch, tumbling_window_end, event_time,
)
from tidewater.functions.text import whitespace_pieces, word_tokens
from tidewater.functions.segment import member_segment

__all__ = [
    "strict_bigint", "digits_bigint", "strict_int", "strict_double_text", "strict_timestamp",
    "nullify_hive_null", "window_end", "utc_day", "arrival_batch", "tumbling_window_end",
    "event_time", "whitespace_pieces", "word_tokens",
    
]
