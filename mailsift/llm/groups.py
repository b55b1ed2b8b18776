"""Small groups of rows inside a stage that sees whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(df: DataFrame, keys: list[str], apply: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Call ``apply`` with the rows of each distinct ``keys``, one group at a time; groups must fit a worker's memory.

    Unlike a grouped map it starts no exchange of its own for every group, which matters for very many small groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            rows = list(zip(*(table[k].to_pylist() for k in keys)))
            begin = 0
            for i, key in enumerate(rows):
                if last is not None and key != last:
                    if i > begin:
                        held.append(table.slice(begin, i - begin))
                    if (out := apply(pa.concat_tables(held))) is not None:
                        yield out
                    held, begin = [], i
                last = key
            held.append(table.slice(begin))
        if held and (out := apply(pa.concat_tables(held))) is not None:
            yield out

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
