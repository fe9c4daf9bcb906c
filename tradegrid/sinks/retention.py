"""Retention that bounds storage for jobs that repeatedly overwrite the same partitions, such as streaming jobs."""

from collections import defaultdict, deque
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tradegrid.files import resolve_hadoop_path


class RetentionPolicy:
    """Retains the current version of each partition and up to ``spare_copies`` previous versions.

    Previous versions serve readers that started before a commit. Once the limit is exceeded, the oldest is
    deleted. The policy applies only to directories written by the running job: they are tracked in memory for
    the lifetime of the job, so data from an earlier job or another writer is never deleted.
    """

    def __init__(self, spare_copies: int = 1):
        if spare_copies < 0:
            raise ValueError("the number of spare copies cannot be negative")
        self._spare_copies = spare_copies
        # The remaining partitions in each load directory written, and the load directories of each previous version.
        self._made: defaultdict[str, set[str]] = defaultdict(set)
        self._spares: defaultdict[tuple[str, str], deque[list[str]]] = defaultdict(
            deque
        )

    def note_written(self, load_dir: str, partition: str) -> None:
        """Track a partition directory that the job has just written under a new load directory."""
        self._made[load_dir].add(partition)

    def note_replaced(
        self, spark: SparkSession, table: str, partition: str, load_dirs: Iterable[str]
    ) -> None:
        """Mark the partition version in ``load_dirs`` as superseded, and delete the oldest one if over the limit."""
        versions = self._spares[table, partition]
        versions.append(
            [
                load_dir
                for load_dir in load_dirs
                if partition in self._made.get(load_dir, ())
            ]
        )
        for load_dir in (
            versions.popleft() if len(versions) > self._spare_copies else ()
        ):
            self._remove(spark, load_dir, partition)

    def _remove(self, spark: SparkSession, load_dir: str, partition: str) -> None:
        remaining = self._made[load_dir]
        remaining.remove(partition)
        # Also delete parent directories that would be left empty.
        segments = partition.split("/")
        while segments and not any(
            other.split("/")[: len(segments) - 1] == segments[:-1]
            for other in remaining
        ):
            segments.pop()
        if not remaining:
            del self._made[load_dir]
        file_system, hadoop_path = resolve_hadoop_path(
            spark, "/".join([load_dir, *segments])
        )
        file_system.delete(hadoop_path, True)
