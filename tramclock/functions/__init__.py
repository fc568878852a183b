"""Column expressions shared by the operators. All are built-in Spark functions, so they stay inside
whole-stage code generation."""

from tramclock.functions.ids import int32_from_text
from tramclock.functions.time import (
    LOCAL_SHIFT_S,
    epoch_date,
    epoch_hour,
    fact_file_name,
    file_stem_epoch,
    local_date,
    local_hour,
    zoned_wall_clock,
)

__all__ = [
    "LOCAL_SHIFT_S",
    "epoch_date",
    "epoch_hour",
    "fact_file_name",
    "file_stem_epoch",
    "int32_from_text",
    "local_date",
    "local_hour",
    "zoned_wall_clock",
]
