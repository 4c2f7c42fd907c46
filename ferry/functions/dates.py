"""Date text parsing over the migration's accepted input formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date formats, tried in this order (so 03/04/1990 reads day-first):
# %Y-%m-%d, %d/%m/%Y, %m/%d/%Y, %Y%m%d — as Spark datetime patterns (one or two digits for day and month).
DATE_FORMATS = ["yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "yyyyMMdd"]


def parse_date_multi(text: Column, formats: list[str] | None = None) -> Column:
    """The first format that fully matches wins; text matching none gives null."""
    tries = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in (formats or DATE_FORMATS)]
    return F.coalesce(*tries).cast("date")


def reformat_date_text(text: Column, formats: list[str] | None = None) -> Column:
    """Date text rewritten as yyyy-MM-dd; text that matches no format is returned unchanged."""
    parsed = parse_date_multi(text, formats)
    return F.when(parsed.isNull(), text).otherwise(F.date_format(parsed, "yyyy-MM-dd"))


def is_zero_date(text: Column) -> Column:
    """MySQL's zero date literal."""
    return text.isin("0000-00-00", "0000-00-00 00:00:00")
