"""Running a function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


ROWS = 256  # texts held as Python objects at a time


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ROWS rows. After the last one, Arrow's free memory goes back to the system: a
    worker lives on for later tasks."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: str, start: Callable[[], Callable],
              binary: bool = False, extra: tuple = ()) -> DataFrame:
    """One row per input row: its id, the ``extra`` columns, and the ``fields`` computed from its text.

    ``start`` runs once per task and returns the function of one batch, which takes
    the list of texts (bytes if ``binary``; None where null) and returns one list of
    values per field. Texts are read whole; the output carries none of them, unless
    ``extra`` or the function says so.
    """
    text = F.col(text_col).cast("binary") if binary else F.col(text_col)
    kept = [F.col(id_col), *[F.col(c) for c in extra]]
    source = docs.select(text.alias("text"), *[c.alias(f"kept{i}") for i, c in enumerate(kept)])
    computed = T._parse_datatype_string(fields)
    types = [to_arrow_type(f.dataType) for f in computed.fields]
    names = [id_col, *extra, *computed.fieldNames()]
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in
                           zip(names, [*source.schema.fields[1:], *computed.fields], strict=True)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in portions(batches):
            values = function(batch.column(0).to_pylist())
            columns = [*batch.columns[1:], *[pa.array(v, t) for v, t in zip(values, types, strict=True)]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, schema)


def change_batches(docs: DataFrame, text_col: str, start: Callable[[], Callable]) -> DataFrame:
    """``docs`` with all its columns, after a function of each batch and the list of its texts.

    ``start`` runs once per task and returns that function, which gives back a batch of
    the same columns: with rows left out, or with another column of texts.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in portions(batches):
            yield function(batch, at, batch.column(at).to_pylist())

    return docs.mapInArrow(run, docs.schema)
