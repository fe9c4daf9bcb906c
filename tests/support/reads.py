"""Helpers for checking which files and how many rows a job reads."""

import os
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(*places):
    """Temporarily zero-fill the given Parquet files or directories of them, preserving sizes and timestamps."""
    paths = [
        path
        for root in map(Path, places)
        for path in (root, *root.rglob("*.parquet"))
        if path.is_file()
    ]
    originals = {path: (path.read_bytes(), path.stat()) for path in paths}
    assert originals

    def rewrite_files(transform) -> None:
        for path, (content, file_stat) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        rewrite_files(lambda content: content)


def count_scanned_rows(df) -> int:
    """Return the number of rows output by Parquet scans. ``df`` must have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )
