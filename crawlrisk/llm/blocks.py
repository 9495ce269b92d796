"""Running NumPy code inside tasks, on blocks of rows whose size in bytes is bounded."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlrisk.llm.ragged import Ragged, arrow_lengths

# Small enough for a block's working arrays to stay in the processor's cache.
CACHE_BLOCK_BYTES = 1 << 20
# What a row counts for beyond its length, so that blocks of empty rows are bounded too.
_ROW_OVERHEAD = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = CACHE_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that the lengths in a block's first column add up to `size`, plus at most one row."""
    held, room = [], size
    for batch in batches:
        before = np.concatenate(
            [[0], np.cumsum(arrow_lengths(batch.column(0)) + _ROW_OVERHEAD)]
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(before, before[start] + room)), batch.num_rows
            )
            held.append(batch.slice(start, stop - start))
            room -= before[stop] - before[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)
    # Arrow would keep what the blocks used, although the worker's next step may need its memory elsewhere.
    pa.default_memory_pool().release_unused()


def iter_cache_blocks(block: pa.RecordBatch) -> Iterator[Ragged]:
    """The first column of a large block, in parts of the size of a `CACHED_BLOCK`."""
    return (Ragged.from_arrow(part.column(0)) for part in rebatch_by_size([block]))


def batch_udf(
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
    result_type: str,
    *columns: Column,
) -> Column:
    """A column that `function` computes from a partition's batches of `columns`. Other columns stay in the JVM."""

    def evaluate(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(map(pa.RecordBatch.from_struct_array, rows))

    arguments = F.struct(
        *(column.alias(f"argument_{number}") for number, column in enumerate(columns))
    )
    return F.arrow_udf(evaluate, result_type)(arguments)


def text_batch_udf(
    function: Callable[..., pa.Array], result_type: str, text: Column, *others: Column
) -> Column:
    """A column with one value per text. `function` gets a block of texts as UTF-8 bytes, then the other columns."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for block in rebatch_by_size(batches):
            yield function(Ragged.from_arrow(block.column(0)), *block.columns[1:])

    return batch_udf(evaluate, result_type, text.cast("binary"), *others)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    """Equally long columns as one column of structs."""
    return pa.record_batch(dict(fields)).to_struct_array()
