"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal comparable with the load and event times in the source tables."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def days_from_auction(timestamp_col: str, auction_date_col: str = "remfecha") -> Column:
    """Return a timestamp's offset in days from the auction date, negative before the auction."""
    return datediff(col(timestamp_col).cast("date"), auction_date_col)
