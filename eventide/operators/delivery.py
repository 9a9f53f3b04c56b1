"""Delivery to external stores in transactions: all rows of a batch become visible at once, or none.

Each task stages its rows with the store and hands back a receipt.  Once every task is done, the
receipts are published together.  What failed or repeated attempts have staged is not among them
and is never seen.  A transaction has a label, and a label is published once: a stream that
repeats its last batch after a restart doubles nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from eventide.session import ship_package


class Store(Protocol):
    """What an external store must offer; receipts are short texts, such as transaction ids."""

    def stage(self, batches: Iterator[pa.RecordBatch]) -> str | None:
        """Take the rows of one task without showing them; runs on an executor."""

    def publish(self, label: str, receipts: list[str]) -> None:
        """Show all that was staged under ``receipts`` at once, unless ``label`` was published before."""

    def discard(self, receipts: list[str]) -> None:
        """Forget what was staged under ``receipts``."""


class FolderStore:
    """Keeps each transaction as a folder of Parquet files, which appears under its label by one rename."""

    def __init__(self, root: str):
        self.root = root

    def _storage(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def stage(self, batches: Iterator[pa.RecordBatch]) -> str | None:
        storage, root = self._storage()
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return None
        name = f"{uuid.uuid4().hex}.parquet"
        storage.create_dir(f"{root}/_staged")
        with parquet.ParquetWriter(f"{root}/_staged/{name}", first.schema, filesystem=storage) as file:
            file.write_batch(first)
            for batch in batches:
                file.write_batch(batch)
        return name

    def publish(self, label: str, receipts: list[str]) -> None:
        storage, root = self._storage()
        if storage.get_file_info(f"{root}/{label}").type != fs.FileType.NotFound:
            return self.discard(receipts)
        ready = f"{root}/_staged/{uuid.uuid4().hex}"
        storage.create_dir(ready)
        for name in receipts:
            storage.move(f"{root}/_staged/{name}", f"{ready}/{name}")
        storage.move(ready, f"{root}/{label}")

    def discard(self, receipts: list[str]) -> None:
        storage, root = self._storage()
        for name in receipts:
            storage.delete_file(f"{root}/_staged/{name}")


@dataclass
class Receipt(WriterCommitMessage):
    value: str | None


def deliver(rows: DataFrame, store: Store, label: str) -> None:
    """Hand all ``rows`` to ``store`` as the transaction ``label``; if a task fails for good, none."""
    spark = rows.sparkSession
    ship_package(spark)

    def values(messages: list[Receipt | None]) -> list[str]:
        return [m.value for m in messages if m and m.value]

    class Writer(DataSourceArrowWriter):
        def write(self, iterator: Iterator[pa.RecordBatch]) -> Receipt:
            return Receipt(store.stage(iterator))

        def commit(self, messages: list[Receipt | None]) -> None:
            store.publish(label, values(messages))

        def abort(self, messages: list[Receipt | None]) -> None:
            store.discard(values(messages))

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "delivery"

        def writer(self, schema, overwrite: bool) -> Writer:
            return Writer()

    spark.dataSource.register(Delivery)
    rows.write.format("delivery").mode("append").save()
