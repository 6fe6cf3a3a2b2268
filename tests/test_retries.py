"""Tasks lost while an archive batch is computed or written are retried without changing the result."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import json, os, sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession, functions as F
    from pyspark import TaskContext

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    import pinloom.sinks.archive_store as store
    from pinloom.sinks.object_archive import archive_records

    marker = os.path.join(sys.argv[2], "failed-once")
    write_marker = os.path.join(sys.argv[2], "write-failed-once")
    original = store._object_batches

    def failing_writer(root, store, threads=16):
        write = original(root, store, threads)
        if not store:
            return write

        def run(batches):
            # The first attempt of one writing task dies after its first objects are written.
            for pdf in write(batches):
                yield pdf
                ctx = TaskContext.get()
                if ctx.attemptNumber() == 0 and not os.path.exists(write_marker):
                    open(write_marker, "w").close()
                    raise RuntimeError("task lost while writing")

        return run

    store._object_batches = failing_writer

    def die_once(batches):
        # The first attempt of the first task fails after its rows have begun to flow.
        for i, pdf in enumerate(batches):
            yield pdf
            ctx = TaskContext.get()
            if ctx.partitionId() == 0 and ctx.attemptNumber() == 0 and not os.path.exists(marker):
                open(marker, "w").close()
                raise RuntimeError("task lost")

    # Made-up messages: 400 names, each written twice with increasing versions.
    rows = spark.range(0, 800, 1, 4).selectExpr(
        "concat('k', id % 400) AS k", "concat('body-', id) AS value", "id AS v")
    flaky = rows.mapInPandas(die_once, rows.schema)
    out = archive_records(flaky, os.path.join(sys.argv[2], "archive"), "k", ["v"])
    got = sorted((r["path"], r["body"]) for r in out.contents().collect())
    print(json.dumps({"failed": os.path.exists(marker) and os.path.exists(write_marker), "rows": got}))
    """
)


def test_retried_archive_write_is_exact(tmp_path):
    script = tmp_path / "job.py"
    script.write_text(SCRIPT)
    out = subprocess.run(
        [sys.executable, str(script), ROOT, str(tmp_path)], capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert result["failed"]
    want = sorted((f"k{i}", f"body-{i + 400}") for i in range(400))
    assert [tuple(r) for r in result["rows"]] == want
    assert sorted(p.name for p in (tmp_path / "archive" / "objects").iterdir()) == sorted(w[0] for w in want)
