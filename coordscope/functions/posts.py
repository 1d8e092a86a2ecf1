"""Column expressions over post metadata: time, platform domain, author and sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-1 of the empty string: the collector writes it for posts without an author.
SHA1_OF_EMPTY = "da39a3ee5e6b4b0d3255bfef95601890afd80709"

# Accepted post time text: date, 'T' or space, time, optional fraction, optional 'Z' or ±HH:MM.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# A leading scheme and then a leading 'www.' (lower case only) are not part of the domain.
URL_PREFIX_PATTERN = r"^(https?://)?(www\.)?"

# |sentiment| above this, compared in 32-bit float, is extreme.
SENTIMENT_EXTREME = 0.8

# Gap used for an author with fewer than two timed posts, and seconds per day.
NO_GAP_SECONDS = 86400.0
SECONDS_PER_DAY = 86400.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(date: Column | str) -> Column:
    """Lenient UTC timestamp: the accepted forms are parsed, anything else (or impossible) is null."""
    date = _c(date)
    return F.when(date.rlike(TIMESTAMP_PATTERN), date.try_cast("timestamp"))


def domain(url: Column | str) -> Column:
    """Platform host of a URL: scheme and 'www.' removed, cut before the first '/'; case kept."""
    return F.substring_index(F.regexp_replace(_c(url), URL_PREFIX_PATTERN, ""), "/", 1)


def is_real_author(author_hash: Column | str) -> Column:
    """An author hash that is not null, not '' and not the SHA-1 of ''."""
    a = _c(author_hash)
    return a.isNotNull() & (a != "") & (a != SHA1_OF_EMPTY)


def has_author(author_hash: Column | str) -> Column:
    return F.when(is_real_author(author_hash), 1).otherwise(0).cast("int")


def counts_as_author(author_hash: Column | str) -> Column:
    """Author test of the copy lookups: only null and '' are left out, the SHA-1 of '' counts."""
    a = _c(author_hash)
    return a.isNotNull() & (a != "")


def sentiment_filled(sentiment: Column | str) -> Column:
    return F.coalesce(_c(sentiment).cast("float"), F.lit(0.0).cast("float"))


def sentiment_extreme(sentiment: Column | str) -> Column:
    """1 when |sentiment| > 0.8 with both sides 32-bit floats (a stored 0.8 is not extreme)."""
    s = sentiment_filled(sentiment)
    return F.when(F.abs(s) > F.lit(SENTIMENT_EXTREME).cast("float"), 1).otherwise(0).cast("int")
