"""Extract HTML elements from a DataFrame of pages."""

from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from racklens import schemas
from racklens.functions import markup
from racklens.functions.markup import Selector, find_elements

# Serialize the module with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Approximate bytes of HTML per chunk. Limits the matches held as Python objects at one time.
CHUNK_BYTES = 1 << 20


def select_elements(
    pages: DataFrame,
    selectors: Mapping[str, Selector],
    thin_out: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Replace the `html` column with one array of matches per selector, in document order.

    Each page is parsed once, without a shuffle. Both batch and streaming input are supported. Spark
    cannot push filters or column pruning through this step, so apply them first. `thin_out` is an
    optional row filter applied to each Arrow batch before parsing. It receives every column except
    `html` and must preserve them.

    Pages are never copied and matches are emitted in chunks, so a task uses only a few MB beyond
    its input batch, regardless of the session's batch size.
    """
    names = list(selectors)
    queries = list(selectors.values())
    types = {
        name: ArrayType(schemas.schema(**dict.fromkeys(selector.fields, schemas.TEXT)))
        for name, selector in selectors.items()
    }
    arrow_type = to_arrow_type(schemas.schema(**types))

    def split_into_chunks(sizes: list[int]) -> Iterator[range]:
        start, n_bytes = 0, 0
        for end, size in enumerate(sizes, start=1):
            n_bytes += size
            if n_bytes >= CHUNK_BYTES or end == len(sizes):
                yield range(start, end)
                start, n_bytes = end, 0

    def parse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        html, indices = batch["html"], pa.array(range(len(batch)), pa.int64())
        rows = batch.drop_columns("html").append_column("_place", indices)
        rows = thin_out(rows) if thin_out else rows
        indices, rows = rows["_place"], rows.drop_columns("_place")
        match_iter = find_elements(
            (html[i].as_py() or "" for i in indices.to_pylist()), queries
        )
        for chunk in split_into_chunks(
            pc.binary_length(html).fill_null(0).take(indices).to_pylist()
        ):
            matches = pa.array(list(islice(match_iter, len(chunk))), arrow_type)
            sliced = (column[chunk.start : chunk.stop] for column in rows.columns)
            yield pa.record_batch(
                [*sliced, *matches.flatten()], names=[*rows.column_names, *names]
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parsed in map(parse_batch, batches):
            yield from parsed

    return pages.mapInArrow(
        parse_batches, schemas.extend_schema(pages.drop("html").schema, **types)
    )
