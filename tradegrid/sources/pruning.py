"""File and row group pruning for table scans.

A file is identified by a *fingerprint*, a hash of its path, size and modification time, so a rewritten file counts
as new. Fingerprint sets are held on the driver: they are smaller than the file index that Spark already keeps there.
"""

import re
from collections.abc import Collection, Set
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tradegrid.functions.rows import any_of
from tradegrid.session import batched_listing_scope

# Maximum number of values pushed down to Parquet as individual equality predicates.
MAX_PUSHED_VALUES = 64

_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def file_fingerprint() -> Column:
    """Return the fingerprint of each row's source file, as a column named ``stamp``."""
    return expr(_FILE_FINGERPRINT_EXPR).alias("stamp")


def is_in_fingerprints(
    fingerprints: Collection[int], expression: str = "stamp"
) -> Column:
    """Return a predicate that is true where ``expression`` is one of ``fingerprints``."""
    return expr(
        f"{expression} IN ({', '.join(f'{fp}L' for fp in sorted(fingerprints))})"
        if fingerprints
        else "false"
    )


def filter_by_files(
    df: DataFrame, fingerprints: Set[int], all_fingerprints: Set[int] | None = None
) -> DataFrame:
    """Filter to rows from the files with the given fingerprints. Spark does not open any other file.

    If ``all_fingerprints`` gives those of every file in the table, the shorter of IN and NOT IN is used.
    """
    if all_fingerprints is not None and len(all_fingerprints) < 2 * len(fingerprints):
        return df.where(
            ~is_in_fingerprints(all_fingerprints - fingerprints, _FILE_FINGERPRINT_EXPR)
        )
    return df.where(is_in_fingerprints(fingerprints, _FILE_FINGERPRINT_EXPR))


def list_files(df: DataFrame) -> DataFrame:
    """Return the ``stamp``, ``path`` and ``bytes`` of each input file of ``df``, without opening any."""
    spark = df.sparkSession
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in df.inputFiles()
    ]
    if not paths:
        return spark.createDataFrame([], "stamp long, path string, bytes long").limit(0)
    with batched_listing_scope(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
    return files_df.select(file_fingerprint(), "path", col("length").alias("bytes"))


def collect_file_fingerprints(df: DataFrame) -> set[int]:
    """Collect the fingerprints from ``list_files`` to the driver."""
    return {fingerprint for (fingerprint,) in list_files(df).select("stamp").collect()}


def prune_row_groups(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows of ``df`` that match ``keys_df``, which holds a single column of ``df``.

    A short key list is pushed down so that Parquet skips row groups and pages; a long one is left to the caller's join.
    """
    [column] = keys_df.columns
    values = [
        value for (value,) in keys_df.dropna().limit(MAX_PUSHED_VALUES + 1).collect()
    ]
    if len(values) > MAX_PUSHED_VALUES:
        return df
    # Parquet checks its statistics against only the min and max of an IN list, but against each branch of an OR.
    return df.where(any_of([col(column) == value for value in sorted(set(values))]))


def prune_files(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``prune_row_groups``, for wide, unsorted tables.

    The key column is scanned first, as a key-to-file index, and only files that contain a key are read in full.
    """
    [column], df = keys_df.columns, prune_row_groups(df, keys_df)
    if len(df.inputFiles()) > 1:
        files_df = (
            df.select(column, file_fingerprint())
            .join(keys_df, column, "left_semi")
            .select("stamp")
            .distinct()
        )
        df = filter_by_files(df, {fingerprint for (fingerprint,) in files_df.collect()})
    return df
