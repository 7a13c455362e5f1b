"""Time-based holdout: the table's last hours are used for testing and never for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brisa.functions.times import hour_number

TEST_HOURS = 72


def is_test_hour(measurements: DataFrame, test_hours: int = TEST_HOURS) -> Column:
    """Check whether a row's ``hour`` falls within the ``test_hours`` ending at the table's latest hour."""
    return (
        col("hour")
        > measurements.select(hour_number(F.max("date")) - test_hours).scalar()
    )
