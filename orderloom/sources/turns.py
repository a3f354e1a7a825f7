"""An advisory FIFO lock that serializes a table's writers, so that none computes a version it then can't publish.

The lock only avoids wasted work. The optimistic concurrency check at publish time still resolves every race, so
neither a writer that bypasses the lock nor clock skew can cause a lost update.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from orderloom.files import FileSystem
from orderloom.sources.warehouse import Warehouse

POLL_SECONDS = 0.2
RENEWAL_SECONDS = 10
EXPIRY_SECONDS = 60


@contextmanager
def turn_to_write(warehouse: Warehouse, table: str) -> Iterator[None]:
    """Acquire the table's write lock by waiting for earlier leases. Expired ones, e.g. after a crash, are skipped."""
    filesystem = FileSystem(warehouse.spark, warehouse.root)
    queue_dir = f"{warehouse.root}/_turns/{table}"
    lease_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(RENEWAL_SECONDS):
            filesystem.touch(f"{queue_dir}/{lease_id}")

    def is_first_in_queue() -> bool:
        return all(
            name >= lease_id or time.time() - mtime > EXPIRY_SECONDS
            for name, mtime in filesystem.modified_at(queue_dir).items()
        )

    filesystem.write_text(f"{queue_dir}/{lease_id}", "")
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        # The initial delay lets a lease requested just before this one become visible.
        time.sleep(POLL_SECONDS)
        while not is_first_in_queue():
            time.sleep(POLL_SECONDS)
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        filesystem.remove(f"{queue_dir}/{lease_id}")
