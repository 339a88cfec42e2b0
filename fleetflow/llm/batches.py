"""Arrow batches inside Python tasks, cut so that memory follows a task's largest text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_CHARS = 1_000_000


def text_chunks(batches: Iterable[pa.RecordBatch], chars: int = CHUNK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) lists of about ``chars`` characters; each batch is (id, text), a null text reads as empty."""
    ids: list = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids.append(key)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= chars:
                    yield ids, texts
                    ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def arrow_type(rows: DataFrame, column: str) -> pa.DataType:
    """The Arrow type in which Spark hands a column to Python and takes it back."""
    return to_arrow_type(rows.schema[column].dataType)
