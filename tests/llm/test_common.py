"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pinloom.llm.common import stored


def test_few_large_rows_fill_several_row_groups(spark):
    def large_rows(batches):
        for batch in batches:
            for i in batch.column("id").to_pylist():
                values = np.random.default_rng(i).integers(0, 2**62, 1 << 20)
                yield pa.RecordBatch.from_arrays([pa.array([values])], ["values"])

    table = stored(spark.range(0, 12, 1, 1).mapInArrow(large_rows, "values array<long>"), "large-rows")
    (path,) = [p for folder in table.inputFiles() for p in glob.glob(folder.removeprefix("file://"))]
    found = pq.ParquetFile(path).metadata
    assert found.num_rows == 12
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 50 << 20
