"""Token counts of documents, by a public tokenizer.

Arrow batches are cut into slices of about equal bytes. Within a slice texts
are cut at spaces no token crosses, each distinct piece is encoded once, and
only lengths leave the tokenizer.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from citylens.llm.encoders import count
from citylens.llm.text import slices


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, the tokens of its whole text.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file. No begin, end
    or padding tokens are added. A null text counts as empty and has 0 tokens.
    A column named n_tokens is replaced.
    """
    docs = docs.drop("n_tokens")

    def counted(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(count(tokenizer, batch.column("text")), pa.int64())],
                                             [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(counted, StructType([*docs.schema.fields, StructField("n_tokens", LongType())]))
