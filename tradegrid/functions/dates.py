"""Parse the date formats that depots use in sheets and file names. Unparseable values become null."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    substring,
    substring_index,
    when,
)

from tradegrid.functions.rows import any_of

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTH_NAMES = [name[:3] for name in _MONTH_NAMES]

# Order file names look like "Daily fill Depot 5 April 2024_all.xlsx": the date starts at the
# fourth word and is followed by a nine-character suffix.
_FIRST_DATE_WORD_INDEX = 4
_SUFFIX_LENGTH = 9
_WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def _parse_day_month_year(text: Column, month_names: list[str]) -> Column:
    # Casting an ISO string is several times cheaper than parsing with a datetime pattern, and it behaves
    # the same under every timeParserPolicy.
    date_regex = rf"(?i)\A[0-9]{{1,2}} (?:{'|'.join(month_names)}) (?!0000)[0-9]{{4}}\z"
    month_abbr = lower(substring(substring_index(text, " ", -2), 1, 3))
    month = find_in_set(month_abbr, lit(",".join(_SHORT_MONTH_NAMES))).cast("string")
    year = substring_index(text, " ", -1)
    day = substring_index(text, " ", 1)
    return when(
        text.rlike(date_regex), concat_ws("-", year, month, day).try_cast("date")
    )


def parse_report_date(text: Column) -> Column:
    """Parse a date such as ``5 Feb 2024`` or ``05 FEB 2024``. The whole string must match."""
    return _parse_day_month_year(text, _SHORT_MONTH_NAMES)


def has_month_suffix(text: Column, months: Iterable[str]) -> Column:
    """Check whether a report date string ends with the month and year of any of ``months`` (``yyyy-MM``).

    Unlike a filter on the parsed date, this predicate can be pushed down to Parquet.
    """
    suffixes = []
    for year, month_no in (month.split("-") for month in sorted(months)):
        month_abbr = _SHORT_MONTH_NAMES[int(month_no) - 1]
        suffixes += [
            f" {''.join(letters)} {year}"
            for letters in product(*zip(month_abbr, month_abbr.upper()))
        ]
    return any_of([text.endswith(suffix) for suffix in suffixes])


def date_from_file_name(file_name: Column) -> Column:
    """Extract the date from an order file name. Accepts abbreviated and full month names."""
    words = regexp_extract_all(file_name, lit(_WORD_PATTERN), 0)
    date_with_suffix = array_join(F.slice(words, _FIRST_DATE_WORD_INDEX, 3), " ")
    text = regexp_extract(date_with_suffix, rf"\A(.*).{{{_SUFFIX_LENGTH}}}\z", 1)
    return _parse_day_month_year(text, _MONTH_NAMES + _SHORT_MONTH_NAMES)
