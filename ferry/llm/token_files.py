"""Token counts of documents in flat token files that have no index.

Such files hold token ids one after the other; an end-of-document id closes each document, and a
document may run on from one file into the next. Blocks of a file are searched for that id with array
operations. What lies before a block's first end belongs to a document that began earlier: running
sums over the blocks' summaries stitch it together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.tables import written

BLOCK_TOKENS = 4_000_000
ENDS = "file string, block long, tokens long, ends array<int>"


def _open(path: str) -> pa.NativeFile:
    """Open a file in a shared folder or in any store that Arrow knows by its scheme, for reads at any place."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def find_ends(files: DataFrame, end_id: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS, most_tasks: int = 20_000) -> DataFrame:
    """Positions of ``end_id`` per block of each file: file, block, tokens, ends (from 0 in the block).

    ``files`` has path and length, as Spark's ``binaryFile`` source lists them. Blocks are dealt out to up to
    ``most_tasks`` tasks, and each task reads the bytes of its own blocks only, one block at a time, so files may
    have any size. A file whose length is no multiple of a token's size stops the job. An empty file has one empty block.
    """
    size = np.dtype(token_type).itemsize
    block_bytes = block_tokens * size
    n = F.greatest(F.ceil(F.col("length") / block_bytes), F.lit(1))
    whole = F.when(F.col("length") % size == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path")).cast("long"))
    tasks = min(most_tasks, files.agg(F.sum(n)).first()[0] or 1)
    blocks = files.select("path", whole.alias("length"), F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("block")).repartition(tasks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block_bytes
                with _open(row["path"]) as file:
                    file.seek(first)
                    tokens = np.frombuffer(file.read(min(block_bytes, row["length"] - first)), token_type)
                ends = pa.array([np.flatnonzero(tokens == end_id).astype(np.int32)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array([row["path"]]), pa.array([row["block"]]), pa.array([len(tokens)]), ends],
                                                 ["file", "block", "tokens", "ends"])

    return blocks.mapInArrow(search, ENDS)


def running_starts(blocks: DataFrame) -> DataFrame:
    """Add to each block ``open``, the tokens since the last document end before it, and ``documents`` before it.

    Blocks follow each other by file name and block number. Sums run inside each file first, then over one
    summary row per file.
    """
    last = F.when(F.size("ends") > 0, F.col("tokens") - F.element_at("ends", -1) - 1)
    summary = blocks.select("file", "block", "tokens", F.size("ends").cast("long").alias("n"), last.alias("tail"))

    def scan(rows: DataFrame, group: list[str], order: str) -> DataFrame:
        before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        end = F.max(F.when(F.col("tail").isNotNull(), F.col("_start") + F.col("tokens") - F.col("tail"))).over(before)
        return (rows.withColumn("closed", end.isNotNull())
                .withColumn("open", F.col("_start") - F.coalesce(end, F.lit(0)))
                .withColumn("documents", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("_start"))

    inside = scan(summary, ["file"], "block")
    files = summary.groupBy("file").agg(
        F.sum("tokens").alias("tokens"), F.sum("n").alias("n"),
        F.max(F.when(F.col("tail").isNotNull(), F.struct("block", "tail"))).alias("last"),
        F.collect_list(F.struct("block", "tokens")).alias("blocks"))
    after = F.aggregate(F.filter("blocks", lambda b: b["block"] > F.col("last.block")), F.lit(0).cast("long"), lambda a, b: a + b["tokens"])
    files = files.select("file", "tokens", "n", (F.col("last.tail") + after).alias("tail"), F.lit(0).alias("all"))
    outside = scan(files, ["all"], "file").select("file", F.col("open").alias("file_open"), F.col("documents").alias("file_documents"))
    return inside.join(outside, "file").select(
        "file", "block", (F.col("open") + F.when(F.col("closed"), 0).otherwise(F.col("file_open"))).alias("open"),
        (F.col("documents") + F.col("file_documents")).alias("documents"))


def count_tokens(spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document in a folder of flat token files: document (from 0), n_tokens, file, end.

    Files follow each other by name. ``n_tokens`` leaves the end mark out and is 0 for an empty document.
    ``file`` and ``end`` (token position in the block numbered ``block``) say where the document ends. Tokens
    after the last end mark form one last document with ``end`` null. A folder without tokens gives no rows.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    blocks = written(find_ends(files, end_id, token_type, block_tokens), "token-ends")
    starts = running_starts(blocks)
    found = blocks.join(starts, ["file", "block"])
    previous = F.when(F.col("i") == 0, -1 - F.col("open")).otherwise(F.get("ends", F.col("i") - 1))
    documents = found.select("file", "block", "ends", "open", "documents", F.posexplode("ends").alias("i", "end")).select(
        (F.col("documents") + F.col("i")).alias("document"), (F.col("end") - previous - 1).alias("n_tokens"), "file", "block", "end")
    total = blocks.agg(F.sum("tokens").alias("tokens"), F.sum(F.size("ends")).alias("n"))
    rest = total.join(documents.agg(F.sum("n_tokens").alias("counted")), how="cross").select(
        F.col("n").alias("document"), (F.col("tokens") - F.col("n") - F.coalesce("counted", F.lit(0))).alias("n_tokens"),
        F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("block"), F.lit(None).cast("int").alias("end"))
    return documents.unionByName(rest.where("n_tokens > 0"))
