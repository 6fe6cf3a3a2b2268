"""Reading document tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pinloom.sources.tables import read_table
from pinloom.storage import run_folder

#: Texts are processed inside a task in slices of at most about this many bytes.
SLICE_BYTES = 4 << 20
#: How stored tables are written. A row may be a whole segment of an index, so a writer checks after each
#: row, not only after a hundred, whether it holds a full row group. Readers load a row group at a time.
ROW_GROUPS = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a dataset folder."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder, and read back.

    This cuts the lineage: what follows reads the files, so a lost executor
    never makes earlier work run again, and a column pruned from the read
    costs nothing.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.options(**ROW_GROUPS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch by rows so that each slice holds at most ``limit`` bytes of text.

    A single longer text forms a slice of its own; nothing is cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
