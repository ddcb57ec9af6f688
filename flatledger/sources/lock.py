"""A lease-based lock that prevents concurrent runs from writing to the same target."""

import logging
import posixpath
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flatledger.sources import folders

log = logging.getLogger(__name__)


class RunInProgress(RuntimeError):
    """Raised when another run holds a lease on the same target."""


@contextmanager
def single_run(
    spark: SparkSession, target: str, lease_seconds: float = 300
) -> Iterator[None]:
    """Lock ``target`` for the duration of the block, or raise :class:`RunInProgress`.

    Each run writes its lease file before checking for others, so at least one of two concurrent
    runs detects the conflict. A heartbeat thread renews the lease; if the run is killed, the lease
    expires after ``lease_seconds``. All timestamps come from the file system's clock.
    """
    lease_dir = folders.join_path(target, "_runs")
    with folders.temporary_path(
        spark, folders.join_path(lease_dir, "claim-")
    ) as lease_path:
        folders.touch(spark, lease_path)
        lease_mtimes = folders.get_modification_times(spark, lease_dir)
        now = lease_mtimes.pop(posixpath.basename(lease_path))
        if any(now - mtime < lease_seconds for mtime in lease_mtimes.values()):
            raise RunInProgress(
                f"another run is writing to {target}, or was killed within {lease_seconds} seconds"
            )

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 5):
                try:
                    folders.touch(spark, lease_path)
                except Exception:
                    log.exception("could not renew the claim on %s", target)

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
