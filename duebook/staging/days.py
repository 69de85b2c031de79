"""Distribute rows evenly across partitions that each contain few days."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from duebook.functions.sql import aliased_columns
from duebook.functions.text import unless_placeholder
from duebook.runtime import get_shuffle_partitions

DAY_COLUMN = "detected_day"

# Hash days into a fixed number of buckets, so invalid labels cannot inflate the list of counts.
_NUM_DAY_BUCKETS = 1024
_DAY_BUCKET = (
    f"pmod(hash({unless_placeholder(f'string({DAY_COLUMN})')}), {_NUM_DAY_BUCKETS})"
)

_MIN_TASK_ROWS = 5000


class DayPartitioner:
    """Range-partitions rows into equal-sized partitions using cumulative row counts per day.

    A large day spans many partitions and small days share one, so the shuffled rows can be written
    partitioned by day without another shuffle or many small files. Within a day, rows are assigned
    by content hash, which splits large files and co-locates duplicates.
    ``row_count`` is the total number of rows and ``count`` is the number of partitions.
    """

    def __init__(self, rows: DataFrame, weight: str = "1") -> None:
        counts_df = rows.groupBy(*aliased_columns(day_group=_DAY_BUCKET)).agg(
            *aliased_columns(size=f"sum({weight})")
        )
        self._sizes = dict(sorted(counts_df.collect()))
        self.row_count = sum(self._sizes.values())
        self._total = max(self.row_count, 1)
        max_partitions = get_shuffle_partitions(rows.sparkSession)
        self.count = min(max_partitions, math.ceil(self._total / _MIN_TASK_ROWS))

    def task_of(self, key_columns: Sequence[str]) -> str:
        """Return SQL for a row's zero-based partition ID, based on its day and ``key_columns``."""
        sizes = [self._sizes.get(bucket, 0) for bucket in range(_NUM_DAY_BUCKETS)]
        offsets = " ".join(map(str, accumulate(sizes, initial=0)))
        bounds = f"CAST(split('{offsets}', ' ') AS ARRAY<BIGINT>)"
        start = f"{bounds}[{_DAY_BUCKET}]"
        end = f"{bounds}[{_DAY_BUCKET} + 1]"
        position = f"{start} + pmod(xxhash64({', '.join(key_columns)}), greatest({end} - {start}, 1))"
        return f"int(({position}) * {self.count} DIV {self._total})"
