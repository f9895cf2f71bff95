"""Arrow batches of bounded size for Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size; a larger one holds a single row.

    After the last one, memory that is no longer used goes back to the system: workers stay
    for later tasks, and other workers need it meanwhile.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(1, batch[column].nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
