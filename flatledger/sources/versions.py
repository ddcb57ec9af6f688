"""Replace a table atomically by alternating writes between two directories."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from flatledger.sources import folders

VERSION_MARKER = "_version-"


@dataclass(frozen=True)
class Versions:
    """A point-in-time view of a table's two directories. The one with the latest marker is current."""

    spark: SparkSession
    label: str
    current: str
    spare: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Versions":
        """Resolve the versions of the table at ``path``. ``label`` is empty before the first commit."""
        labelled_dirs = [
            (
                max(
                    folders.list_suffixes(spark, directory, VERSION_MARKER), default=""
                ),
                directory,
            )
            for directory in (
                folders.join_path(path, "a"),
                folders.join_path(path, "b"),
            )
        ]
        (_, spare), (label, current) = sorted(labelled_dirs)
        return cls(spark, label, current, spare)

    def succeed(self, write_fn: Callable[[str], None], label: str | None = None) -> str:
        """Overwrite the spare directory using ``write_fn``, commit it as current and return its path.

        Creating the version marker is the commit point, so an earlier failure does not affect
        readers. Labels sort in write order and default to an incrementing counter.
        """
        write_fn(self.spare)
        label = label or f"{int(self.label or 0) + 1:012d}"
        folders.touch(
            self.spark, folders.join_path(self.spare, f"{VERSION_MARKER}{label}")
        )
        return self.spare
