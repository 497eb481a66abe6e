"""Token counts of documents without making their ids.

Each task cuts its texts into pre-tokens, counts the pieces of each distinct pre-token once,
joins the counts to the pre-tokens of each document and sums them. Nothing is shuffled and no
document's ids are ever held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .arrays import bounded, column
from .pretokens import shared_encoder


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    A null text counts as empty, with no bytes and no tokens. Rows with a null or repeated id are
    counted each for itself; other columns are not read.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in bounded(batches, text_col, 16 << 20):
            texts = column(batch, text_col)
            n = encoder.count(texts)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([column(batch, id_col), n_bytes, pa.array(n), pa.array(n > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
