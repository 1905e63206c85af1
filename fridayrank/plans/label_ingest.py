"""Jobs that ingest label files and upsert them into the labels table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fridayrank.operators.labels import LABEL_KEY, deduplicate_labels
from fridayrank.operators.merges import KEPT, changed_labels
from fridayrank.plans.registry import job
from fridayrank.sources.inputs import Inputs
from fridayrank.sources.label_files import (
    STATUS_OK,
    get_latest_labels,
    parse_label_files,
)
from fridayrank.storage.scratch import resolve_output_folder
from fridayrank.storage.table import Table


@job
def target_files_load(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every line of the received label files, and return each with its status.

    Writes valid lines to ``label_lines`` as typed rows and invalid lines to ``label_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = parse_label_files(Inputs(spark, input_dir)["target_files"])
    is_ok = col("status") == STATUS_OK
    Table(spark, f"{folder}/label_lines").replace(
        lines.where(is_ok).drop("raw_text", "status")
    )
    rejected = lines.where(~is_ok).select("file_id", "line_no", "raw_text", "status")
    Table(spark, f"{folder}/label_quarantine").replace(rejected)
    return lines.drop("received_at", "raw_text")


@job
def target_upsert(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid lines from the received files into ``labels``, and return that table.

    The first run initializes the table from the published labels. ``merge_action`` records the
    last action applied to each row: ``kept``, ``inserted`` or ``updated``.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    labels_table = Table(
        spark, f"{folder}/labels", keys=LABEL_KEY, cluster_by="friday_date"
    )
    if not labels_table.exists():
        labels_table.replace(
            deduplicate_labels(inputs.targets).withColumn("merge_action", lit(KEPT))
        )
    lines = parse_label_files(inputs["target_files"])
    labels_table.merge(
        changed_labels(get_latest_labels(lines), labels_table.read_around(lines))
    )
    return labels_table.read()
