"""File-based leases for mutual exclusion between runs, within or across processes."""

import random
import threading
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from boxtally.folders import Folder

LEASE_TTL_SECONDS = 60.0

# Acquisition timeout, long enough for a killed run's lease to expire.
LEASE_WAIT_SECONDS = 2 * LEASE_TTL_SECONDS


class AlreadyRunning(RuntimeError):
    """Raised when another run holds a required lease."""


def _acquire_leases(
    folder: Folder, subjects: Collection[str], lapse: float
) -> list[str]:
    """Create a lease file per subject before checking for conflicts, so two runs can never both succeed."""
    lease_files = [folder.new_name(subject) for subject in subjects]
    for lease_file in lease_files:
        folder.touch(lease_file)
    # Use the new file's modification time as "now", so expiry is based on the file system's clock.
    expiry_cutoff = folder.changed_at(lease_files[-1]) - lapse
    other_leases = {
        name: name.rpartition("-")[0]
        for name in folder.names()
        if name not in lease_files
    }
    held = {
        subject
        for name, subject in other_leases.items()
        if (folder.changed_at(name) or 0) > expiry_cutoff
    }
    if conflicts := sorted(held.intersection(subjects)):
        for lease_file in lease_files:
            folder.discard(lease_file)
        raise AlreadyRunning(
            f"another run holds {', '.join(conflicts)} in {folder.path}"
        )
    return lease_files


@contextmanager
def lease(
    spark: SparkSession,
    path: str,
    subjects: Collection[str],
    wait: float = 0,
    lapse: float = LEASE_TTL_SECONDS,
) -> Iterator[None]:
    """Hold leases on all ``subjects`` in a block; raise ``AlreadyRunning`` if not acquired within ``wait`` seconds.

    Each lease is a file in ``path``, renewed by a heartbeat thread. A killed run's lease expires
    after ``lapse`` seconds, so no manual cleanup is needed.
    """
    folder = Folder(spark, path)
    deadline = time.monotonic() + wait
    while True:
        try:
            lease_files = _acquire_leases(folder, subjects, lapse)
            break
        except AlreadyRunning:
            if time.monotonic() >= deadline:
                raise
            # Back off with jitter so competing runs do not retry in lockstep.
            time.sleep(random.uniform(0, lapse / 30))

    stop_event = threading.Event()

    def renew_leases() -> None:
        while not stop_event.wait(lapse / 4):
            for lease_file in lease_files:
                folder.touch(lease_file)

    heartbeat_thread = threading.Thread(
        target=renew_leases, name="lease-renewer", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        for lease_file in lease_files:
            folder.discard(lease_file)
