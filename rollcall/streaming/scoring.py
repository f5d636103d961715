"""Streaming inference: score incoming messages with the saved response model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import parse_epoch_millis
from rollcall.models.response import INPUT_LEAVES, ResponseModel, get_first_responses
from rollcall.operators.messages import (
    DELIVERY_COLUMNS,
    deduplicate_deliveries,
    flatten_messages,
)
from rollcall.sources.tables import read_table, stream_table
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.scratch import cached
from rollcall.streaming.runner import StreamJob


class ResponseScorer(StreamJob):
    """Predicts the probability of a "yes" for each message, without using its actual response.

    The model is trained on ``archive`` on the first run and loaded from ``folder`` on restart.
    """

    def __init__(self, archive: DataFrame, folder: str | None = None):
        super().__init__(archive.sparkSession, folder)
        self.model = ResponseModel(self.spark, f"{self.folder}/model")
        self._scores = BatchTable(
            self.spark,
            f"{self.folder}/scores",
            "message_id bigint, response string, yes_probability double",
        )
        if not self.model.is_trained():
            self.model.train(get_first_responses(archive))

    def transform(self, stream: DataFrame) -> DataFrame:
        leaf_fields = [*INPUT_LEAVES, "mtime", "response"]
        return deduplicate_deliveries(
            flatten_messages(stream, leaf_fields, keep=DELIVERY_COLUMNS)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_time = F.timestamp_millis(parse_epoch_millis("mtime"))
        with cached(batch):
            self._scores.append(self.model.score(batch, event_time), batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()


def response_scoring_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the response model on the archive and score all stored messages with it."""
    job = ResponseScorer(read_table(spark, data_dir, "rsvp_archive"), out_dir)
    return job.catch_up(stream_table(spark, data_dir, "rsvp_messages"))
