"""Behavioural window operators.

Every operator appends columns to an event frame and keeps its rows.  All of
them partition by (entity key, calendar day) rather than by key alone, so a
hot account that holds a large share of all events is spread over as many
tasks as it has active days.  Context that crosses a day boundary (trailing
windows, the previous event, pooled averages, month-long ranks) is carried
either by copying a bounded slice of the previous day into the next bucket or
through small (key, day) summary tables.
"""

from ledgerlens.operators.axes import NULL_DAY, with_time_axes, drop_axes
from ledgerlens.operators.trailing import COUNT_KINDS, Trailing, trailing
from ledgerlens.operators.ranks import conditional_rank, daily_dense_rank
from ledgerlens.operators.travel import previous_event, travel
from ledgerlens.operators.long_windows import pooled_mean, trailing_days
from ledgerlens.operators.flow import flow_ratio

__all__ = ["COUNT_KINDS", "NULL_DAY", "with_time_axes", "drop_axes", "Trailing", "trailing", "conditional_rank",
           "daily_dense_rank", "previous_event", "travel", "pooled_mean", "trailing_days", "flow_ratio"]
