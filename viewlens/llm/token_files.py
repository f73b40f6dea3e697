"""Count the tokens of each document in flat token files without an index.

Such a file is nothing but token identifiers, with a separator after each
document.  Tasks scan blocks of a file side by side.  A prefix scan over what
the blocks found then tells each one how many documents came before it and
where the one that reaches into it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.storage import open_file
from viewlens.session import saved

BLOCK_TOKENS = 4 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as (path, length), without reading them."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def count_tokens(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of the token files (path, length in bytes): (path, document, first_token, n_tokens), counted from 0 in each file.

    Tokens after the last separator are a document too; between two separators
    in a row lies an empty one.  An empty file has none.
    """
    width = np.dtype(dtype).itemsize
    files = files.select("path", (F.col("length") / width).cast("long").alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("begin"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    file.seek(row["begin"] * width)
                    tokens = np.frombuffer(file.read(block_tokens * width), dtype)
                ends = np.flatnonzero(tokens == separator) + row["begin"]
                if row["begin"] + len(tokens) == row["tokens"] and tokens[-1] != separator:
                    ends = np.append(ends, row["tokens"])
                found = pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([row["path"]]), pa.array([row["begin"]], pa.int64()), found], ["path", "begin", "ends"])

    scanned = saved(blocks.repartition(max(1, blocks.count())).mapInArrow(scan, "path string, begin long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "begin", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    carried = carried.select("path", "begin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.last("last", True).over(before), F.lit(-1)).alias("previous"))
    starts = F.transform(F.slice(F.concat(F.array("previous"), "ends"), F.lit(1), F.size("ends")), lambda end: end + 1)
    documents = F.arrays_zip(starts.alias("first_token"), F.col("ends").alias("end"))
    return (
        scanned.join(carried, ["path", "begin"])
        .select("path", "documents", F.posexplode(documents).alias("place", "found"))
        .select("path", (F.col("documents") + F.col("place")).alias("document"), F.col("found.first_token"), (F.col("found.end") - F.col("found.first_token")).alias("n_tokens"))
    )
