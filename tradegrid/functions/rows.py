"""Column expressions for filtering, unpivoting and checksumming rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# One third of the 63 bits in a positive long.
_HASH_CHUNK_BITS = 21


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree so that hundreds of them don't overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def unpivot_columns(
    values: Mapping[str, Column], label_col: str, value_col: str
) -> list[Column]:
    """Return columns that unpivot ``values`` to one row per entry, as ``label_col`` (the key) and ``value_col``.

    Equivalent to ``unpivot``, but lets Spark reuse a downstream exchange across branches of the query
    plan. With ``unpivot``, each branch would scan and shuffle the input again.
    """
    pairs = [
        [lit(key).alias(label_col), column.alias(value_col)]
        for key, column in values.items()
    ]
    if len(pairs) == 1:
        return pairs[0]
    return [inline(array(*[struct(*pair) for pair in pairs]))]


def checksum_agg(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate that detects changed and duplicated rows.

    It is a sum of positive row hashes, so the checksums of disjoint subsets add up to that of their union.
    """
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = shiftrightunsigned(
        xxhash64(*columns, *map(isnull, columns)), 1
    ).bitwiseOR(1)
    # Summing longs is much faster than summing wide decimals. Splitting each hash into three chunks
    # avoids overflow for up to four trillion rows.
    checksum = lit(0).cast("decimal(38,0)")
    for shift in (2 * _HASH_CHUNK_BITS, _HASH_CHUNK_BITS, 0):
        chunk = shiftrightunsigned(row_hash, shift).bitwiseAND(
            (1 << _HASH_CHUNK_BITS) - 1
        )
        checksum = checksum * (1 << _HASH_CHUNK_BITS) + F.sum(chunk)
    return checksum
