"""Resolve user-supplied locations to topics and stores.

A location is a directory, ``kafka:TOPIC``, ``mongodb:COLLECTION`` or ``sql:TABLE``. Server
addresses and credentials are read from a TOML file so they never appear on the command line.
"""

import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from rollcall.schema import COUNT_LOG, DETAIL
from rollcall.sources.topic import FolderTopic, KafkaTopic, Topic
from rollcall.stores.batch_table import BatchSink, BatchTable
from rollcall.stores.documents import DocumentCollection
from rollcall.stores.sql_table import Database, SqlTable


@dataclass(frozen=True)
class Connections:
    """Connection settings from the ``kafka``, ``mongodb`` and ``sql`` config sections."""

    spark: SparkSession = field(repr=False)
    settings: dict[str, dict] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | None) -> "Connections":
        """Load settings from a TOML file. Without one, only directory locations are supported."""
        return cls(
            spark, tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        )

    def topic(self, location: str) -> Topic:
        """Return the Kafka or file-based topic at ``location``."""
        if name := _parse_location_name("kafka", location):
            return KafkaTopic(self.spark, name=name, **self._section("kafka"))
        return FolderTopic(self.spark, location)

    def archive(self, location: str) -> BatchSink:
        """Return the detail archive sink at ``location``."""
        if name := _parse_location_name("mongodb", location):
            return DocumentCollection(collection=name, **self._section("mongodb"))
        return BatchTable(self.spark, location, DETAIL)

    def count_log(self, location: str) -> BatchTable | SqlTable:
        """Return the count log table at ``location``."""
        if name := _parse_location_name("sql", location):
            return SqlTable(self.spark, self.database(), name)
        return BatchTable(self.spark, location, COUNT_LOG)

    def database(self) -> Database:
        """Return the configured SQL database."""
        return Database(**self._section("sql"))

    def _section(self, scheme: str) -> dict:
        if scheme not in self.settings:
            raise ValueError(
                f"a {scheme}: location needs a [{scheme}] section in the connections file"
            )
        return self.settings[scheme]


def _parse_location_name(scheme: str, location: str) -> str | None:
    prefix, _, name = location.partition(":")
    return name if prefix == scheme else None
