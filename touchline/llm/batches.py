"""Arrow batches cut to a size that a Python worker can hold several copies of."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text in one slice; a longer text is a slice by itself.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, with at most ``most`` bytes in column ``text`` or a single row at a time."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else []
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
