"""Convert a stream of graph edges into facts, sentences that describe each relationship."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradloom.operators.graph import UserLookup
from gradloom.streaming.job import StreamJob
from gradloom.streaming.upserts import UpsertTable


class FactCounter(StreamJob):
    """Maintain a table of distinct facts and their edge counts for a static set of users."""

    def __init__(self, spark: SparkSession, output: str, vertices: DataFrame) -> None:
        super().__init__(spark, output)
        self.users = UserLookup(vertices)
        schema = "src bigint, dst bigint, fact string, n_edges bigint"
        self._facts = UpsertTable(self.folder / "facts", schema, {"n_edges": "sum"})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        edge_counts = batch.groupBy("src", "dst", "relation").agg(
            expr("count(*) AS n_edges")
        )
        self._facts.upsert(batch_id, self.users.facts(edge_counts))

    def facts(self) -> DataFrame:
        return self._facts.read()
