"""Helpers for injecting a failure just before a job commits and checking which files it modified."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tradegrid.sinks import store


@contextmanager
def stopped_before(record: str, sink=store):
    """Fail the job after it writes its data but before it writes the run record whose path ends with ``record``."""
    original_create_text = sink.create_text

    def create_text_or_fail(spark, path: str, text: str) -> None:
        if path.endswith(record):
            raise InterruptedError("stopped by the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(sink, "create_text", create_text_or_fail)
        yield


def get_file_mtimes(directories) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file in the given directories."""
    paths = [
        path for directory in directories for path in Path(directory).glob("*.parquet")
    ]
    assert paths
    return {path: path.stat().st_mtime_ns for path in paths}
