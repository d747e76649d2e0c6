"""The rows that no other row beats on several measures at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that merge the skylines of all partitions before a last one does.
MERGE_TASKS = 16


def unbeaten(values: np.ndarray) -> np.ndarray:
    """Which rows of ``values`` no other row beats; smaller is better.

    A row that beats another stands before it in lexicographic order, so one
    pass that compares each row with the unbeaten ones before it is enough.
    """
    kept, found = np.zeros(len(values), bool), np.empty_like(values)
    n = 0
    for i in np.lexsort(values.T[::-1]):
        before = found[:n]
        if not ((before <= values[i]).all(1) & (before < values[i]).any(1)).any():
            kept[i] = True
            found[n] = values[i]
            n += 1
    return kept


def skyline(rows: DataFrame, lower: list[str], higher: list[str], decimals: int = 6) -> DataFrame:
    """The rows of ``rows`` that no other row beats, unchanged.

    A row beats another if it is at least as good on all measures and better
    on one; ``lower`` names the measures where less is better, ``higher``
    those where more is. They are compared after rounding to ``decimals``.
    Rows that are equal on all measures stay or go together. Rows with a null
    or NaN measure cannot be compared and are left out.

    Each partition finds its own unbeaten rows, and only those are merged, so
    no pair of all rows is ever formed. A task holds its unbeaten rows and one
    batch; the last one holds the result.
    """
    measures = [F.round(F.col(x).cast("double"), decimals) for x in lower]
    measures += [-F.round(F.col(x).cast("double"), decimals) for x in higher]
    width = len(measures)
    compared = rows.withColumn("_measures", F.array(*measures)).where(
        ~F.exists("_measures", lambda x: x.isNull() | F.isnan(x)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            values = held["_measures"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            held = held.filter(pa.array(unbeaten(values.reshape(-1, width))))
        if held is not None:
            yield from held.to_batches()

    found = compared.mapInArrow(best, compared.schema)
    for tasks in (MERGE_TASKS, 1):
        found = found.repartition(tasks).mapInArrow(best, compared.schema)
    return found.drop("_measures")
