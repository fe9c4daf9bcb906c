"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from tradegrid.llm.arrays import iter_text_blocks


def map_blocks(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int,
) -> Column:
    """Apply ``func`` to a string or binary column in blocks, producing one ``return_type`` value per row."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_blocks(batch, block_bytes))

    return arrow_udf(apply_to_blocks, return_type)(texts)


def valid_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a 16-byte hash of ``doc_id`` and ``text`` that identifies documents even with duplicate or null ids."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(sha2(concat_ws("\n", doc_id, "text"), 256).substr(1, 32))
