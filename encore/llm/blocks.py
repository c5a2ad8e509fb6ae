"""Blocks of documents, for corpus-wide counts that go back to the documents.

Each block sends what it holds once, however many of its documents hold it, and gets one answer for it. So neither
the counts nor their answers grow where one line or token is in a third of all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 16 << 20


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Cut batches into blocks of about ``limit`` bytes of ``text``, each with a number that no other task uses.

    A longer text is a block of its own.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        bounds = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(bounds, limit + (bounds[row - 1] if row else 0), "right")))
            part = batch.slice(row, end - row)
            yield pa.array(np.full(len(part), number)), part
            number, row = number + 1, end


def packed(docs: DataFrame, *replaced: str) -> DataFrame:
    """The columns ``doc``, with all that is neither text nor to be replaced, and ``text``, empty where null."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *replaced)]
    return docs.select(F.struct(*others, F.lit(0).alias("_")).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))


def unpacked(df: DataFrame) -> DataFrame:
    """The documents' own columns again, followed by the new ones."""
    own = [F.col(f"doc.`{c}`") for c in df.schema["doc"].dataType.names if c != "_"]
    return df.select(*own, *[c for c in df.columns if c != "doc"])


def on_first_row(n: int, values: pa.StructArray) -> pa.ListArray:
    """A column of n lists: ``values`` in the first row, nothing in the others."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.full(n, len(values))).astype(np.int32)), values)


def extended(schema: T.StructType, columns: str) -> T.StructType:
    """``schema`` with more columns, given as DDL."""
    return T.StructType(schema.fields + T.StructType.fromDDL(columns).fields)
