"""Text helpers: catalog keys, image URLs and UTC timestamp text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Path prefix under which the site serves uploaded images, and the image shown
# when a beer has none.
MEDIA_PREFIX = "/media/"
DEFAULT_IMAGE = "images.jpg"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_url(c) -> Column:
    """'/media/' + stored path, or the default image when the path is NULL or empty."""
    c = _col(c)
    return F.concat(F.lit(MEDIA_PREFIX),
                    F.when(c.isNull() | (c == ""), F.lit(DEFAULT_IMAGE)).otherwise(c))


def fold_key(c) -> Column:
    """Trim and lower-case: the key under which styles or emails compare equal."""
    return F.lower(F.trim(_col(c)))


def squash_key(c) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case."""
    c = F.regexp_replace(_col(c), r"\s+", " ")
    return F.lower(F.trim(c))


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


_DAY_MICROS = 86_400_000_000


def _utc_parts(c):
    """(UTC calendar date, microseconds since UTC midnight) of a timestamp, by
    integer arithmetic on epoch microseconds: no session time zone, no
    daylight-saving gaps."""
    micros = F.unix_micros(_col(c))
    day = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(day), F.pmod(micros, F.lit(_DAY_MICROS))


def iso_utc_text(c, spark: SparkSession | None = None) -> Column:
    """ISO-8601 text in UTC: 'YYYY-MM-DDTHH:MM:SSZ', with '.ffffff' before the Z
    only when the microseconds are not zero."""
    date, tod = _utc_parts(c)
    secs = F.floor(tod / F.lit(1_000_000))
    frac = F.pmod(tod, F.lit(1_000_000))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.pmod(F.floor(secs / 60), F.lit(60))),
                        two(F.pmod(secs, F.lit(60))))
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    return F.when(_col(c).isNotNull(), F.concat(
        F.date_format(date, "yyyy-MM-dd"), F.lit("T"), clock, F.coalesce(fraction, F.lit("")),
        F.lit("Z")))


def utc_year(c, spark: SparkSession | None = None) -> Column:
    return F.year(_utc_parts(c)[0])


def utc_month_text(c, spark: SparkSession | None = None) -> Column:
    return F.date_format(_utc_parts(c)[0], "yyyy-MM")
