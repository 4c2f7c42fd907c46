"""Texts in numbered blocks, so that parts of a corpus-wide result can be sent back to where they belong."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.tables import written

BLOCK_BYTES = 32_000_000


def text_blocks(docs: DataFrame, change: Callable[[bytes], bytes] = bytes, block_bytes: int = BLOCK_BYTES,
                write: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The documents with ``text`` as changed bytes (null: empty), and block and row, which name a document.

    A block holds consecutive documents of about ``block_bytes``. The result is written, as the numbers depend
    on how the input was split; ``write`` does so in another way than ``written``.
    """
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, row, size = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            batch["text"] = [change(t or b"") for t in batch["text"]]
            places = []
            for t in batch["text"]:
                if size > block_bytes:
                    block, row, size = block + 1, 0, 0
                places.append((block, row))
                row, size = row + 1, size + len(t)
            batch["block"], batch["row"] = zip(*places) if places else ((), ())
            yield batch

    docs = docs.withColumn("text", F.col("text").cast("binary"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    blocks = docs.mapInPandas(deal, f"{schema}, block long, row long")
    return write(blocks) if write else written(blocks, "text-blocks")
