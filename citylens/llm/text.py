"""Words, hashes and byte-balanced slices of Arrow text columns.

These helpers run inside ``mapInArrow`` tasks. A slice holds about
``SLICE_BYTES`` of text, so memory per task is bounded by the slice and by the
longest single text, not by the batch Spark sends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citylens.session import shared_dir

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of ``column``.

    A text longer than that gets a slice of its own. No row is lost or moved.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(size, dtype=np.int64) - size) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of some texts: ``codes`` point into ``vocab``; text i has the
    codes from ``starts[i]`` to ``starts[i + 1]``."""

    codes: np.ndarray
    vocab: pa.Array
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self)), self.lengths)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split at ASCII white space (space, tab to carriage return).

    ``lower`` lower-cases A to Z only. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    full = pc.greater(pc.binary_length(words), 0)
    if not pc.all(full).as_py() and len(words):
        seen = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
        words, starts = words.filter(full), seen[starts]
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, starts)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by one sort."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def unique_per_row(rows: np.ndarray, ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, id) pairs in order, for ids below ``2 ** bits``."""
    packed = distinct((rows.astype(np.uint64) << np.uint64(bits)) | ids.astype(np.uint64))
    return (packed >> np.uint64(bits)).astype(np.int64), (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir``
    and read it back. The lineage ends there, and the files outlive executors.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
