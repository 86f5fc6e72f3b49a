"""Sliding window aggregations with a single definition for batch and streaming DataFrames."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, unix_micros

from tallyframe.functions.columns import column, columns
from tallyframe.functions.dates import epoch_micros, from_epoch_micros, to_micros

# Column holding the maximum event time in each window.
LATEST_TIME = "latest_time"

# A stream's initial watermark is 1970, so event times are shifted forward by about this much to keep earlier rows.
_CLOCK_OFFSET = datetime.timedelta(days=2000 * 366)


@dataclass(frozen=True)
class WindowedTotals:
    """Compute ``aggregates`` grouped by ``keys`` and by sliding windows over the wall-clock ``time`` column.

    Windows have duration ``length``, slide by ``step`` from midnight of 1970-01-01, and are end-exclusive.
    A window is final once any row's event time is at least ``wait`` (the watermark delay) past its end.
    Rows with a null event time are excluded.
    """

    time: str
    keys: Sequence[str]
    aggregates: Sequence[Column]
    length: datetime.timedelta
    step: datetime.timedelta
    wait: datetime.timedelta

    def __post_init__(self):
        if (
            not 0 < to_micros(self.step) <= to_micros(self.length)
            or to_micros(self.wait) < 0
        ):
            raise ValueError(
                "windows need a step above 0 and up to their length, and a wait of 0 or more"
            )

    def aggregate(self, df: DataFrame) -> DataFrame:
        """Return the keys, ``window_start``, ``window_end``, the aggregates and ``LATEST_TIME`` per window.

        Accepts batch or streaming input. When streaming, open windows are kept in Spark's state store and
        the watermark evicts finalized ones.
        """
        offset_micros = to_micros(-(-_CLOCK_OFFSET // self.step) * self.step)
        shifted_df = df.withColumn(
            "_clock", timestamp_micros(epoch_micros(column(self.time)) + offset_micros)
        )
        watermarked_df = shifted_df.withWatermark(
            "_clock", f"{-(-to_micros(self.wait) // 1000)} milliseconds"
        )
        window = F.window(
            "_clock",
            *[
                f"{to_micros(duration)} microseconds"
                for duration in (self.length, self.step)
            ],
        )
        totals_df = watermarked_df.groupBy(
            *columns(self.keys), window.alias("_window")
        ).agg(*self.aggregates, F.max(column(self.time)).alias(LATEST_TIME))
        window_bounds = [
            from_epoch_micros(unix_micros(col("_window")[bound]) - offset_micros).alias(
                f"window_{bound}"
            )
            for bound in ("start", "end")
        ]
        return totals_df.select(
            *columns(self.keys),
            *window_bounds,
            *columns(totals_df.columns[len(self.keys) + 1 :]),
        )

    def of_table(self, df: DataFrame) -> DataFrame:
        """Return batch totals with ``is_final``, matching the streaming output for the same input rows."""
        return with_is_final(self.aggregate(df), to_micros(self.wait))

    def first_window_end(self, event_time: Column) -> Column:
        """Return the end of the earliest window containing ``event_time``, in epoch microseconds."""
        event_micros = epoch_micros(event_time)
        step_micros = to_micros(self.step)
        return (
            event_micros
            + step_micros
            - pmod(event_micros - to_micros(self.length), lit(step_micros))
        )


def with_is_final(totals_df: DataFrame, delay_micros: int) -> DataFrame:
    """Replace ``LATEST_TIME`` with an ``is_final`` flag. ``totals_df`` must contain all windows."""
    watermark_micros = totals_df.agg(
        epoch_micros(F.max(LATEST_TIME)) - delay_micros
    ).scalar()
    return totals_df.withColumn(
        "is_final", epoch_micros(col("window_end")) <= watermark_micros
    ).drop(LATEST_TIME)
