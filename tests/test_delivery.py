"""Transactions to an external store when a task fails and when a batch is repeated."""

import pytest

from eventide.operators.delivery import FolderStore, deliver
from eventide.session import run_folder


def failing_store(root):
    class Failing(FolderStore):
        """Breaks off in the task that holds row 0, after the rows were staged."""

        def stage(self, batches):
            batches = list(batches)
            receipt = super().stage(iter(batches))
            if any(0 in b.column("id").to_pylist() for b in batches):
                raise RuntimeError("connection lost")
            return receipt

    return Failing(root)


def test_all_rows_of_a_batch_or_none(spark):
    root = run_folder(spark, "test_delivery")
    rows = spark.range(0, 1000, numPartitions=4)

    def seen():
        return sorted(r.id for r in spark.read.schema("id bigint").parquet(root).select("id").collect())

    with pytest.raises(Exception, match="connection lost"):
        deliver(rows, failing_store(root), "batch=0")
    assert seen() == []
    for _ in range(2):
        deliver(rows, FolderStore(root), "batch=0")
        assert seen() == list(range(1000))
    deliver(spark.range(1000, 1010), FolderStore(root), "batch=1")
    deliver(spark.range(0), FolderStore(root), "batch=2")
    assert seen() == list(range(1010))
