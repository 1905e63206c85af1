"""Download search trends in checkpointed batches, so an interruption loses at most one batch.

Pending topics are written once, partitioned by batch. Each batch reads only its own files and
writes responses to its own folder, so cost scales with the number of topics, not of batches.
"""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from fridayrank.frames import literal_frame
from fridayrank.operators.ranking import with_position
from fridayrank.operators.trends import BY_TOPIC
from fridayrank.sources.search_service import RESPONSE_SCHEMA
from fridayrank.storage.files import Files
from fridayrank.storage.scratch import materialize_partitions

logger = logging.getLogger(__name__)

# Takes search terms and returns one response per topic.
TrendClient = Callable[[DataFrame], DataFrame]
# Takes the number of batches saved so far in this run and the total number of batches.
ProgressCallback = Callable[[int, int], None]


class ResponseLog:
    """One day's responses as plain Parquet, partitioned by ``run`` and ``portion`` (batch number).

    The log is append-only. Every row is a complete response, so a partially written batch needs
    no repair: the next run fetches the missing topics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = Files(spark, path)

    def next_run(self) -> int:
        """Return the next unused run number, starting at 0."""
        run_numbers = (
            int(name.removeprefix("run=")) for name in self._files.names(self._path)
        )
        return max(run_numbers, default=-1) + 1

    def save(self, responses: DataFrame, run_no: int, batch_no: int) -> None:
        responses.write.parquet(f"{self._path}/run={run_no}/portion={batch_no}")

    def read(self) -> DataFrame:
        """Read all responses: one per run and requested topic, with at most one success per topic."""
        schema = f"{RESPONSE_SCHEMA.toDDL()}, run int, portion int"
        if not self._files.exists(self._path):
            return literal_frame(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._path)


def log_progress(saved: int, n_portions: int) -> None:
    logger.info("Saved portion %d of %d of the search download", saved, n_portions)


def ask_in_portions(
    ask: TrendClient,
    path: str,
    topics_per_save: int,
    terms: DataFrame,
    on_saved: ProgressCallback = log_progress,
) -> DataFrame:
    """Fetch each topic in ``terms`` once, checkpointing to the ``ResponseLog`` at ``path``.

    Topics that succeeded in an earlier run are skipped; those that exhausted their retries get a
    new set of attempts. Each batch holds ``topics_per_save`` consecutive topics, and the batch
    size does not affect the responses. ``on_saved`` is called after each batch, and may raise to
    pause the download without losing any responses.
    """
    if topics_per_save < 1:
        raise ValueError("topics_per_save must be at least 1")
    log = ResponseLog(terms.sparkSession, path)
    topics = terms.select(*BY_TOPIC).distinct()
    run_no = log.next_run()
    pending_topics = topics.join(
        log.read().where("succeeded"), [*BY_TOPIC], "left_anti"
    )
    numbered_topics = with_position(pending_topics, BY_TOPIC)
    n_batches = max(math.ceil(numbered_topics.count() / topics_per_save), 1)
    batch_expr = floor((col("position") - 1) / topics_per_save)
    for batch_no, batch_topics in materialize_partitions(
        numbered_topics, batch_expr, n_batches
    ):
        log.save(ask(batch_topics.select(*BY_TOPIC)), run_no, batch_no)
        on_saved(batch_no + 1, n_batches)
    current_responses = log.read().where(col("succeeded") | (col("run") == run_no))
    return current_responses.select(RESPONSE_SCHEMA.names).join(
        topics, [*BY_TOPIC], "left_semi"
    )
