"""MongoDB sink for the detail archive."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

DOCUMENT_ID = "_id"


@dataclass(frozen=True)
class DocumentCollection:
    """A MongoDB collection. Requires the MongoDB Spark connector on the classpath.

    Documents are upserted by ``_id``, so replayed batches and retried tasks do not create
    duplicates.
    """

    uri: str = field(repr=False)
    database: str
    collection: str

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            "operationType": "replace",
            "idFieldList": DOCUMENT_ID,
            "upsertDocument": "true",
        }

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of documents."""
        df.write.save(format="mongodb", mode="append", **self.write_options())
