"""Run a Python function over the texts of a table, Arrow batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

#: Rows turned into Python objects at a time, whatever the size of Spark's batches.
ROWS_AT_ONCE = 256
#: Bytes of a batch on its way to Python. Spark's own bound lets the texts of a few tasks fill an executor's memory outside the heap.
BATCH_BYTES = 4 << 20


def map_texts(
    docs: DataFrame,
    load: Callable[[], Callable[[list[str]], tuple[Sequence[int] | None, list[Sequence]]]],
    columns: dict[str, pa.DataType],
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One pass over ``docs`` that adds Python-made columns to ``keep``.

    ``load()`` runs once per task and returns the function that is given a
    list of texts (null reads as empty). That function returns the values of
    ``columns``, and the position in the list that each output row came from;
    None stands for one row per text, in order.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    n_kept = len(keep)
    source = docs.select(*[docs[k] for k in keep], *[docs[text]] * (text not in keep))
    at_text = [*keep, text].index(text)
    schema = T.StructType([source.schema[k] for k in range(n_kept)] + [T.StructField(k, from_arrow_type(t)) for k, t in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = load()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows, values = make([t or "" for t in part.column(at_text).to_pylist()])
                kept = [part.column(i) for i in range(n_kept)]
                if rows is not None:
                    took = pa.array(rows, pa.int64())
                    kept = [c.take(took) for c in kept]
                made = [pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*keep, *columns])

    return source.mapInArrow(run, schema)


def each(make: Callable[[str], tuple], n: int) -> Callable[[list[str]], tuple[None, list[Sequence]]]:
    """A function of one text with ``n`` results, as ``map_texts`` wants it."""
    return lambda texts: (None, list(zip(*map(make, texts), strict=True)) or [()] * n)
