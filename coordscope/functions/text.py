"""Column expressions over post text and keyword lists.

All of them are plain Spark expressions, so they run inside whole-stage code generation and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it (every such character lies below U+3001),
# as a plain string for trimming and as one Java regex character class.
WS_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
WS = "[" + "".join(f"\\u{ord(ch):04X}" for ch in WS_CHARS) + "]"

# Characters stripped from both ends of an extracted keyword.
KEYWORD_STRIP = """.,!?"'"""

# Keywords kept per text by the token-rule extractor, and keywords used by a fingerprint.
MAX_EXTRACTED_KEYWORDS = 20
FINGERPRINT_KEYWORDS = 8


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(text: Column | str) -> Column:
    """True for null text or text made only of white space."""
    text = _c(text)
    return text.isNull() | text.rlike(r"\A" + WS + r"*\z")


def strip_ws(text: Column | str) -> Column:
    """Remove white space from both ends (all of ``WS_CHARS``, not only the space)."""
    return F.trim(_c(text), F.lit(WS_CHARS))


def text_hash(text: Column | str) -> Column:
    """Hex MD5 of the UTF-8 text, untrimmed and case kept; '' for null or blank text."""
    text = _c(text)
    return F.when(is_blank(text), F.lit("")).otherwise(F.md5(text))


def text_len(text: Column | str) -> Column:
    """Number of Unicode code points; null text counts 0."""
    return F.length(F.coalesce(_c(text), F.lit(""))).cast("bigint")


def keyword_parts(keywords: Column | str) -> Column:
    """Comma-separated keywords, each stripped of white space, blank parts dropped."""
    parts = F.split(F.coalesce(_c(keywords), F.lit("")), ",")
    return F.filter(F.transform(parts, strip_ws), lambda x: x != "")


def kw_count(keywords: Column | str) -> Column:
    """Number of non-blank comma parts; duplicates count each time, null gives 0."""
    return F.size(keyword_parts(keywords)).cast("bigint")


def fingerprint_of(parts: Column) -> Column:
    """MD5 of the first eight code-point-sorted non-empty parts joined by ','; '' when none."""
    kept = F.filter(parts, lambda x: x != "")
    first = F.slice(F.sort_array(kept), 1, FINGERPRINT_KEYWORDS)
    return F.when(F.size(kept) == 0, F.lit("")).otherwise(F.md5(F.array_join(first, ",")))


def kw_fingerprint(keywords: Column | str) -> Column:
    """Order-free fingerprint of a comma-separated keyword list (duplicates kept, case kept)."""
    return fingerprint_of(keyword_parts(keywords))


def keyword_set(keywords: Column | str) -> Column:
    """Distinct comma parts, untrimmed (' a' and 'a' differ); null for null or '' keywords."""
    keywords = _c(keywords)
    return F.when(keywords.isNull() | (keywords == ""), F.lit(None)).otherwise(
        F.array_distinct(F.split(keywords, ","))
    )


def extract_keywords(text: Column | str, max_keywords: int = MAX_EXTRACTED_KEYWORDS) -> Column:
    """Token-rule keywords of a free text.

    Split at runs of white space, keep tokens longer than three code points, strip
    ``. , ! ? " '`` from both ends, keep the first occurrence of each, at most ``max_keywords``.
    Tokens that strip to '' stay in the list.
    """
    tokens = F.split(strip_ws(F.coalesce(_c(text), F.lit(""))), WS + "+")
    long_tokens = F.filter(tokens, lambda t: F.length(t) > 3)
    stripped = F.transform(long_tokens, lambda t: F.trim(t, F.lit(KEYWORD_STRIP)))
    return F.slice(F.array_distinct(stripped), 1, max_keywords)


def pairwise_mean_jaccard(sets: Column | str) -> Column:
    """Mean Jaccard similarity over all unordered pairs of an array of sets; 0 with fewer than two.

    Evaluated by nested higher-order functions, so the pairs are never materialised as rows.
    """
    name = sets if isinstance(sets, str) else None
    if name is None:
        raise TypeError("pass the column name of the array of sets")
    # Sets have no repeats, so their union needs no computing: its size follows from the common part.
    total = (
        f"aggregate(sequence(0, size({name}) - 2), cast(0.0 as double), (acc, i) -> acc + "
        f"aggregate(transform(slice({name}, i + 2, size({name})), other -> "
        f"struct(size(array_intersect({name}[i], other)) as common, size({name}[i]) + size(other) as both)), "
        f"cast(0.0 as double), (acc2, p) -> acc2 + p.common / (p.both - p.common)))"
    )
    n = F.size(F.col(name))
    return F.when(n < 2, F.lit(0.0)).otherwise(F.expr(total) / (n * (n - 1) / 2.0))
