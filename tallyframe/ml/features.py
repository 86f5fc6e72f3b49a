"""Feature vectors for invoice lines: price, quantity and the one-hot encoded weekday.

The format follows :mod:`tallyframe.ml.encoding`. Since there are only seven weekdays, one small aggregation
provides both the encoding and the sizes of the training and test sets.
"""

import datetime
import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from tallyframe.datasets.retail import TRAINING_CUTOFF, filter_dated_lines
from tallyframe.functions.dates import WEEKDAYS, weekday_name, weekday_number
from tallyframe.literals import create_literal_df
from tallyframe.ml.vectors import OneHot, dense_vector
from tallyframe.operators.reshape import TEST, TRAIN, fill_missing, split_name

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeekdayEncoding:
    """A fitted encoding: the weekdays seen in training, in index order."""

    weekdays: tuple[str, ...]

    @classmethod
    def from_counts(cls, lines_per_weekday: Mapping[str, int]) -> "WeekdayEncoding":
        """Index the weekdays by descending training frequency, breaking ties alphabetically."""
        return cls(
            tuple(
                sorted(
                    lines_per_weekday, key=lambda day: (-lines_per_weekday[day], day)
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WeekdayEncoding":
        """Load an encoding written by :meth:`save`."""
        return cls(
            tuple(
                spark.read.schema("weekdays array<string>").json(path).first().weekdays
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding to a new directory."""
        create_literal_df(
            spark, [(self.weekdays,)], "weekdays array<string>"
        ).write.json(path)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Fill missing numeric values with 0, and add ``day_of_week``, ``day_of_week_index`` and ``features``.

        The last weekday is dropped from the one-hot vector. Weekdays unseen in training get a null index and
        null features.
        """
        indexes = [
            self.weekdays.index(day) if day in self.weekdays else None
            for day in WEEKDAYS
        ]
        invoice_date = col("invoice_date")
        indexed_df = fill_missing(lines_df, number=0).select(
            "*",
            weekday_name(invoice_date).alias("day_of_week"),
            get(lit(indexes).cast("array<int>"), weekday_number(invoice_date)).alias(
                "day_of_week_index"
            ),
        )
        weekday_one_hot = OneHot(
            col("day_of_week_index"), max(len(self.weekdays) - 1, 0)
        )
        features = dense_vector([col("unit_price"), col("quantity")], [weekday_one_hot])
        return indexed_df.withColumn("features", features)


@dataclass(frozen=True)
class PreparedLines:
    """Invoice lines with ``split_name`` and features, plus the fitted encoding and the size of each split."""

    lines: DataFrame
    encoding: WeekdayEncoding
    train_size: int
    test_size: int


def prepare_features(
    lines_df: DataFrame, cutoff: datetime.datetime = TRAINING_CUTOFF
) -> PreparedLines:
    """Split the dated lines at ``cutoff``, fit the encoding on the training split, and apply it to both splits."""
    invoice_date = col("invoice_date")
    split_df = filter_dated_lines(lines_df).withColumn(
        "split_name", split_name(invoice_date, cutoff)
    )
    # One scan of a single column yields at most 14 counts, enough to fit the encoding and size both splits.
    counts = {TRAIN: Counter(), TEST: Counter()}
    for split, weekday, count in (
        split_df.groupBy("split_name", weekday_number(invoice_date)).count().collect()
    ):
        counts[split][WEEKDAYS[weekday]] = count
    train_size = counts[TRAIN].total()
    test_size = counts[TEST].total()
    logger.info("%d training lines, %d test lines", train_size, test_size)
    encoding = WeekdayEncoding.from_counts(counts[TRAIN])
    return PreparedLines(encoding.transform(split_df), encoding, train_size, test_size)
