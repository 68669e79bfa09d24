"""Column expressions used by the jobs. All are built-in Spark expressions."""

from starhouse.functions.keys import stable_id
from starhouse.functions.text import java_split_item, split_item, trim_spaces
from starhouse.functions.time import epoch_seconds, hour_epoch, text_epoch, utc_date

__all__ = [
    "stable_id",
    "java_split_item",
    "split_item",
    "trim_spaces",
    "epoch_seconds",
    "hour_epoch",
    "text_epoch",
    "utc_date",
]
