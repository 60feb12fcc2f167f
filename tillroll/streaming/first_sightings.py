"""Stream deduplication that avoids skew from heavily duplicated rows."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike an aggregation, streaming ``dropDuplicates`` shuffles every duplicate. Each task
    therefore deduplicates its Arrow batches first, reducing a hot row to one copy per few thousand.

    Rows with a null in a ``required`` column are dropped before the shuffle and the state store.
    For columns extracted from documents, this is much cheaper than filtering ``stream``: Spark
    pushes such a filter below the projection, re-extracting the document for each use of a value.
    """
    locally_deduplicated = stream.mapInArrow(_deduplicate_each_batch, stream.schema)
    if required:
        locally_deduplicated = locally_deduplicated.dropna(subset=list(required))
    return locally_deduplicated.dropDuplicates()


def _deduplicate_each_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
