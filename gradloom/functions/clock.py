"""Arithmetic on timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours that fall into a
    daylight-saving gap.
    """
    return expr(
        f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
    )
