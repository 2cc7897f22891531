"""Column expressions for notice sentences and page headings.

Every function takes and returns a ``Column``, so it can be used on a
DataFrame column or on a lambda variable inside ``F.transform``/``F.filter``;
all of it runs inside the JVM with whole-stage code generation.

Java regular expressions are used with ``(?U)`` so that ``\\s``, ``\\d``,
``\\w`` and ``\\b`` are Unicode-aware; the explicit ``\\x1c-\\x1f`` range adds
the separator controls that Python counts as whitespace but Java does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including the four information-separator controls.
_WS = r"[\s\x1c-\x1f]"


def collapse_whitespace(c: Column) -> Column:
    """Every run of Unicode whitespace becomes one space; the ends are stripped."""
    return F.trim(F.regexp_replace(c, rf"(?U){_WS}+", " "))


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding Unicode whitespace, keeping inner characters."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


# ---------------------------------------------------------------------------
# Issuer: company name and ticker symbol.
# Ticker symbol: one to six capitals with an optional one-letter class suffix.
TICKER = r"[A-Z]{1,6}(?:\.[A-Z])?"
# Patterns that give both company and ticker, tried in this order.
ISSUER_PATTERNS = [
    rf"^([^(]+?)\s*\(\s*({TICKER})\s*\)\s*performed",
    rf"^([^(]+?)\s*\([^)]*\)\s*\(\s*({TICKER})\s*\)\s*performed",
    rf"^([^(]+?)\s*\(\s*({TICKER})\s*\)",
]
# Fallbacks used independently when none of the above matches.
TICKER_FALLBACK = rf"\(({TICKER})\)"
COMPANY_FALLBACK = r"^([^(]+?)(?:\s+performed|\s+\()"
# Legal suffixes whose trailing dots are dropped from a company name.
LEGAL_SUFFIX = r"\s+(Inc|Corp|Ltd|LLC|Co)\.*$"


def _u(pattern: str) -> str:
    return "(?U)" + pattern


def _first_match(t: Column, group: int) -> Column:
    """Group ``group`` of the first issuer pattern that matches ``t`` (NULL if none)."""
    expr = None
    for pattern in ISSUER_PATTERNS:
        cond = t.rlike(_u(pattern))
        value = F.regexp_extract(t, _u(pattern), group)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def issuer_ticker(t: Column) -> Column:
    """Ticker of a collapsed sentence; '' when none is found."""
    return F.coalesce(_first_match(t, 2), F.regexp_extract(t, _u(TICKER_FALLBACK), 1))


def issuer_company(t: Column) -> Column:
    """Company name of a collapsed sentence, legal-suffix dots removed; '' when none."""
    raw = F.coalesce(_first_match(t, 1), F.regexp_extract(t, _u(COMPANY_FALLBACK), 1))
    cleaned = F.regexp_replace(strip_whitespace(raw), _u(LEGAL_SUFFIX), " $1")
    return strip_whitespace(cleaned)


# ---------------------------------------------------------------------------
# Action type: (pattern on the lower-cased sentence, label); first match wins.
ACTION_TYPE_RULES = [
    (r"consolidation", "Consolidation"),
    (r"(?:stock|forward)\s+split", "Stock Split"),
    (r"merger", "Merger"),
    (r"spin-?off", "Spinoff"),
    (r"dividend", "Dividend"),
    (r"acquisition", "Acquisition"),
    (r"liquidation", "Liquidation"),
    (r"rights\s+distribution", "Rights Distribution"),
    (r"reorganization", "Reorganization"),
    (r"redemption", "Redemption"),
    (r"name\s+change", "Name Change"),
]
OTHER_ACTION = "Other"


def action_type(t: Column, rules=ACTION_TYPE_RULES) -> Column:
    """Label of the first rule whose word-bounded pattern occurs in ``lower(t)``."""
    low = F.lower(t)
    expr = None
    for pattern, label in rules:
        cond = low.rlike(_u(rf"\b{pattern}\b"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(t.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(OTHER_ACTION)))


# ---------------------------------------------------------------------------
# Ratio: the first of these patterns that occurs anywhere wins (any case).
_N = r"\d+(?:\.\d+)?"
RATIO_PATTERNS = [
    rf"{_N}\s+for\s+{_N}",
    rf"{_N}:{_N}",
    rf"{_N}\s*-\s*for\s*-\s*{_N}",
    rf"{_N}\s+to\s+{_N}",
]


def ratio(t: Column) -> Column:
    """The ratio exactly as written, or '' when no pattern occurs."""
    expr = None
    for pattern in RATIO_PATTERNS:
        p = "(?iU)" + pattern
        cond = t.rlike(p)
        value = F.regexp_extract(t, p, 0)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(t.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit("")))


# ---------------------------------------------------------------------------
# Heading dates.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
# First English month-name date of a heading (any case).
DATE_FIND = (r"(?iU)(January|February|March|April|May|June|July|August|September|October"
             r"|November|December)\s+\d{1,2}(?:st|nd|rd|th)?,?\s+\d{4}")
# Lower-case ordinal suffix right after digits.
ORDINAL_SUFFIX = r"(?U)(\d+)(?:st|nd|rd|th)\b"
# Month word, day and year of the found text.
DATE_PARTS = r"(?iU)(\w+)\s+(\d{1,2}),?\s+(\d{4})"


def heading_date_found(heading: Column) -> Column:
    """The first month-name date in a heading, or NULL when there is none."""
    return blank_to_null(F.regexp_extract(heading, DATE_FIND, 0))


def has_date(heading: Column) -> Column:
    """Whether ``heading_date`` is not NULL, by a single search.  Filters use it, as they evaluate repeated parts again."""
    return heading.rlike(DATE_FIND)


def normalise_date(found: Column) -> Column:
    """``yyyy-MM-dd`` text when the found date parses, else the found text unchanged."""
    clean = F.regexp_replace(found, ORDINAL_SUFFIX, "$1")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                             F.lower(F.regexp_extract(clean, DATE_PARTS, 1)))
    parsed = F.concat(F.regexp_extract(clean, DATE_PARTS, 3), F.lit("-"),
                      F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
                      F.lpad(F.regexp_extract(clean, DATE_PARTS, 2), 2, "0"))
    return F.when(clean.rlike(DATE_PARTS) & (month > 0), parsed).otherwise(found)


def heading_date(heading: Column) -> Column:
    """Normalised date of a heading, NULL when the heading holds no date."""
    return normalise_date(heading_date_found(heading))


def valid_iso_date(c: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text when it is a real calendar date, else NULL."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
