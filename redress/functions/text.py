"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space characters trimmed from both ends of text values: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and line breaks are
# deliberately not among them.
SPACE_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# State values that are not codes: the "no state" sentinel becomes NULL and the
# long jurisdiction name becomes its code.
STATE_ALIASES = {
    "NONE": None,
    "UNITED STATES MINOR OUTLYING ISLANDS": "UM",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Trim the space characters in ``SPACE_CHARS`` from both ends."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def clean_text(c) -> Column:
    """Trim spaces and turn an empty result into NULL; case is kept."""
    return F.nullif(strip_spaces(c), F.lit(""))


def normalize_state(c) -> Column:
    """Clean and upper-case a jurisdiction value, mapping the known aliases."""
    upper = F.upper(clean_text(c))
    expr = None
    for alias, code in STATE_ALIASES.items():
        value = F.lit(code).cast("string")
        expr = (F.when(upper == alias, value) if expr is None
                else expr.when(upper == alias, value))
    return expr.otherwise(upper)


def normalized_name(c) -> Column:
    """Upper-case, then drop every character that is not a Unicode letter or digit."""
    return F.regexp_replace(F.upper(_col(c)), r"[^\p{L}\p{Nd}]", "")
