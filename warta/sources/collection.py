"""The vector collection: one row per stored URL with its vector, passage and metadata.

Like the warehouse, a collection is an optional read-only snapshot plus an
append layer ``<root>/<name>``; a collection that does not exist yet reads as
empty and is created by its first append. Stored vectors are never changed.

Vectors of different encoders can't be compared. A collection that is opened
with an encoder's name records it, and refuses to be opened with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warta.lexicon import COLLECTION_NAME
from warta.schemas import ARTICLE_VECTOR, VECTOR_FIELDS
from warta.sources.stored import StoredTable
from warta.sources.warehouse import read_or_empty


class VectorCollection:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = COLLECTION_NAME,
        snapshot: str | None = None,
        encoder: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.snapshot = snapshot
        self.table = StoredTable(spark, f"{root.rstrip('/')}/{name}", ARTICLE_VECTOR)
        self.encoder = encoder
        self._check_encoder()

    def _check_encoder(self) -> None:
        state = self.table.state()
        if self.encoder and (self.snapshot or state.parts) and state.about.get("encoder") != self.encoder:
            raise ValueError(f"the vectors of {self.name} weren't made by {self.encoder}")

    def read(self) -> DataFrame:
        appended = self.table.read().select(*VECTOR_FIELDS)
        if not self.snapshot:
            return appended
        return read_or_empty(self.spark, self.snapshot, ARTICLE_VECTOR).select(*VECTOR_FIELDS).unionByName(appended)

    def urls(self) -> DataFrame:
        return self.read().select("url")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append vector rows; returns the rows as written."""
        self._check_encoder()
        return self.table.append(rows, **({"encoder": self.encoder} if self.encoder else {})).select(*VECTOR_FIELDS)
