"""Streaming jobs that maintain the parsed emails and the correspondence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from mailtremor import schemas
from mailtremor.network.edges import build_directed_edges
from mailtremor.operators.extraction import deduplicate_by_file, parse_messages
from mailtremor.sources.versioned import KeyedTable
from mailtremor.streaming.job import StreamJob, build_update_writer


class ParsedMail(StreamJob):
    """Parses a stream of raw dumps into a table with one row per file.

    Duplicates are resolved by keeping the minimum `message` per file, regardless of arrival order.
    The table does this using the raw message stored with each row, so the query is stateless.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self._emails = KeyedTable(
            spark,
            f"{store}/emails",
            schemas.EMAILS_WITH_SOURCE,
            ["file"],
            keep_smallest="message",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"emails": build_update_writer(stream, self._upsert)}

    def result(self) -> DataFrame:
        return self._emails.read().select(schemas.EMAILS.names)

    def _upsert(self, raw_df: DataFrame, batch_id: int) -> None:
        self._emails.add(parse_messages(deduplicate_by_file(raw_df)), batch_id)


class CorrespondenceEdges(StreamJob):
    """Maintains the directed sender-to-recipient edges of the correspondence graph.

    Both directions of a pair share one state row, so the first reply also marks the existing edge
    as mutual.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self._edges = KeyedTable(
            spark, f"{store}/edges", schemas.EDGES, ["sender", "recipient"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "edges": build_update_writer(build_directed_edges(stream), self._edges.add)
        }

    def result(self) -> DataFrame:
        return self._edges.read()
