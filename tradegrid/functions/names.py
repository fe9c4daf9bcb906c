"""Column expressions for town, product and category names.

Names are uppercased on ingestion, so the lowercase labels below never collide with a real name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, upper

UNSPECIFIED = "unspecified"
OVERALL = "overall"

# The two dimensions of a matrix, which together form the key of a cell.
CELL_KEYS = ("town", "basepack")


def normalize_name(name: Column | str) -> Column:
    """Uppercase a manually entered name. Whitespace is preserved so that padded variants can be detected."""
    return upper(name)


def coalesce_unspecified(name: Column | str) -> Column:
    """Replace a null name with the ``unspecified`` label used in reports."""
    return coalesce(name, lit(UNSPECIFIED))


def contains_ci(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case."""
    return lower(text).contains(substring.lower())
