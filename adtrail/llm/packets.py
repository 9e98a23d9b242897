"""Columns of many small records, packed into one row for each bucket.

Fine-grained keys (a record for every few characters of a corpus) are too many
for one Spark row each.  A task groups its records by bucket and emits a row per
bucket whose binary cells hold whole numpy columns; Spark shuffles the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def pack(bucket: np.ndarray, columns: dict[str, np.ndarray | list[bytes]]) -> pd.DataFrame:
    """One row per bucket: `bucket` and a compressed cell per column.  A column
    of byte strings is joined; its lengths need a column of their own."""
    order = np.argsort(bucket, kind="stable")
    ids, first = np.unique(bucket[order], return_index=True)
    spans = list(zip(first, np.append(first[1:], len(order))))
    squeeze = zstandard.ZstdCompressor(level=1).compress
    out: dict[str, object] = {"bucket": ids.astype(np.int32)}
    for name, values in columns.items():
        if isinstance(values, list):
            cells = [b"".join([values[i] for i in order[a:b]]) for a, b in spans]
        else:
            dealt = np.ascontiguousarray(values[order])
            cells = [dealt[a:b].tobytes() for a, b in spans]
        out[name] = [squeeze(x) for x in cells]
    return pd.DataFrame(out)


def unpack_bytes(cells: pd.Series) -> bytes:
    """The joined bytes of one column over all rows, in row order."""
    expand = zstandard.ZstdDecompressor().decompress
    return b"".join([expand(x) for x in cells])


def unpack(cells: pd.Series, dtype: type | str) -> np.ndarray:
    """The values of one column over all rows, in row order."""
    return np.frombuffer(unpack_bytes(cells), dtype)


def in_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of neighbouring rows whose sizes sum to about `limit` at most;
    a larger row stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def row_chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with about `limit` bytes of text in `column`."""
    for batch in batches:
        for rows in in_chunks(pc.binary_length(batch.column(column)).to_numpy(), limit):
            yield batch.slice(rows.start, rows.stop - rows.start)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """As `row_chunks`, with the texts.

    A batch may hold thousands of long texts; only those of a chunk become Python
    objects at once."""
    for rows in row_chunks(batches, column, limit):
        yield rows, rows.column(column).to_pylist()


def in_frames(step: Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]], column: str, limit: int):
    """`step` for record batches: its frames hold about `limit` bytes of text in `column`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in step(rows.to_pandas() for rows in row_chunks(batches, column, limit)):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return run
