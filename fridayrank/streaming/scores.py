"""Era scores computed from two streams: predictions, and labels that arrive weeks later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fridayrank.operators.candidates import (
    MODEL_SPLIT_KEY,
    compute_candidate_era_scores,
)
from fridayrank.operators.labels import LABEL_KEY
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.periods import PeriodPartitionedTable
from fridayrank.storage.table import Table


def union_predictions_and_labels(
    predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Union both streams so that one checkpoint tracks them. Label rows have a null model name."""
    return predictions.unionByName(labels, allowMissingColumns=True)


class EraScoresView:
    """Each model's score per split and era.

    A single new row can change every rank in its era, so deduplicated input rows are stored by
    date and each batch recomputes scores for only the affected dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.arrivals = PeriodPartitionedTable(
            spark,
            f"{folder}/arrivals",
            schema=f"{SCHEMAS['candidate_scores']}, data_type string, target double",
            period=col("friday_date"),
        )
        self.scores = Table(
            spark,
            f"{folder}/scores",
            keys=[*MODEL_SPLIT_KEY, "friday_date"],
            schema=(
                "model_name string, data_type string, friday_date int, n_rows bigint, score double"
            ),
        )

    def update(self, batch: DataFrame) -> None:
        # Rows are already deduplicated, so the join and preceding aggregations can share a shuffle.
        affected_df = self.arrivals.read(self.arrivals.merge(batch)).repartition(
            *LABEL_KEY
        )
        predictions = affected_df.drop("data_type", "target")
        self.scores.merge(
            compute_candidate_era_scores(predictions, targets=affected_df)
        )

    def read(self) -> DataFrame:
        return self.scores.read()
