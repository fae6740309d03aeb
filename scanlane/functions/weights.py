"""Text of the weight alert.

The message shows the weight to two places the way a JavaScript client
prints a number: the exact decimal weight is first turned into the nearest
binary double, and that double is rounded half up.  So 5.005 kg, whose double
lies just below 5.005, prints as 5.00, while 6.125 (exact in binary) prints
as 6.13.  Only weights whose third decimal is 5 can go either way; for them
we decide whether the double lies at or above the decimal value with an exact
error-free product (Veltkamp split), all in JVM double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlane.schemas import WEIGHT_ALERT_DETAIL


def weight_two_places(weight: Column) -> Column:
    """``weight`` (3 decimal places) as text with 2 places, rounded as above."""
    thousandths = (weight * 1000).cast("decimal(38,0)").cast("bigint")
    d = weight.cast("double")
    # d * 1000 == hi * 1000 + lo * 1000 exactly; hi has at most 26 significant
    # bits, so hi * 1000 is exact and (hi * 1000 - n) is exact by Sterbenz.
    c = d * F.lit(134217729.0)
    hi = c - (c - d)
    lo = d - hi
    above = ((hi * 1000.0 - thousandths.cast("double")) + lo * 1000.0) >= 0
    last = F.pmod(thousandths, F.lit(10))
    up = (last > 5) | ((last == 5) & above)
    hundredths = F.floor(thousandths / 10).cast("bigint") + F.when(up, 1).otherwise(0)
    whole = F.floor(hundredths / 100).cast("bigint")
    frac = F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac)


def weight_alert_detail(weight: Column) -> Column:
    before, after = WEIGHT_ALERT_DETAIL.split("{w}")
    return F.concat(F.lit(before), weight_two_places(weight), F.lit(after))
