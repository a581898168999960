"""Arrow batches as rows and back, for functions that go through sorted rows one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 5_000  # of a batch to send on
CHARACTERS = 4_000_000  # of its texts, about


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one after another."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows gathered to batches of bounded size."""
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(held) == ROWS or characters > CHARACTERS:
            yield batch_of(held, schema)
            held, characters = [], 0
    if held:
        yield batch_of(held, schema)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
