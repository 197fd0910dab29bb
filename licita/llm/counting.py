"""Counting what Python code finds in rows, with little to shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows turned into Python values at a time, and counts that a task holds before it passes them on.
ROWS, HELD = 512, 400_000


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples, a few at a time, so that long texts are not all held twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield from zip(*[c.to_pylist() for c in batch.slice(at, ROWS).columns], strict=True)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def tallied(df: DataFrame, tally: Callable[..., None], keys: str) -> DataFrame:
    """Columns `keys` (a schema text) and `n`: the sums of what `tally(counts, *row)` adds for all rows.

    `counts` maps a tuple of key values to a number. Each task sums up before
    the shuffle, so a key that most rows have costs no more than a rare one.
    """
    kind = to_arrow_schema(StructType.fromDDL(f"{keys}, n long"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for row in rows_of(batches):
            tally(counts, *row)
            if len(counts) > HELD:
                yield batch_of([(*k, n) for k, n in counts.items()], kind)
                counts.clear()
        yield batch_of([(*k, n) for k, n in counts.items()], kind)

    return df.mapInArrow(rows, f"{keys}, n long").groupBy(*kind.names[:-1]).agg(F.sum("n").alias("n"))
