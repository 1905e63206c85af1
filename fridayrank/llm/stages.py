"""Pipeline stages that convert raw documents to token ids, and the runner that chains them.

Each stage takes ``(spark, docs, input_dir)`` and requires only ``doc_id``, ``text`` and ``source``.
All stages except ``encode_tokens`` preserve the columns of ``docs``, regardless of their names.
Texts are never truncated, and empty input produces an empty DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct
from pyspark.sql.types import IntegralType

from fridayrank.llm import jobs
from fridayrank.llm.jaccard import drop_near_duplicates
from fridayrank.llm.mixing import explode_copies
from fridayrank.llm.pseudonyms import pseudonymized
from fridayrank.storage.scratch import materialize, run_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled ``documents`` in ``input_dir``.

    Null and empty texts get the baseline score of a text with no toxic terms and are kept. A long
    text is dropped only if one of its passages would be dropped on its own. Filtering depends only
    on the text, so duplicate rows get the same result and other columns have no effect, even if
    they are null or named ``score``.
    """
    tables = [
        jobs.read_table(spark, input_dir, name) for name in ("documents", "labels")
    ]
    model = jobs.train_toxicity_model(*tables)
    return docs.where(model.score("text") < jobs.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, and all texts without words.

    Identical rows that contain words are deduplicated too. Null ids sort last. Long texts are
    compared in full, and other columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and adjust ``n_chars`` if it exists as an integer column.

    All rows are kept, including duplicates. Nulls stay null and long texts are processed in full.
    Other columns are unchanged, even one named ``replaced``.
    """
    text = pseudonymized("text", jobs.get_pseudonym_key(spark))["text"]
    if not isinstance(
        {f.name: f.dataType for f in docs.schema}.get("n_chars"), IntegralType
    ):
        return docs.withColumn("text", text)
    length = coalesce(F.length("text"), lit(0))
    pseudonymized_df = docs.withColumns(
        {"text": text, "n_chars": col("n_chars") - length}
    )
    return pseudonymized_df.withColumn("n_chars", col("n_chars") + length)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Resample and shuffle the documents to balance the sources. Copies keep their ``doc_id``.

    A null source is treated as its own source. Duplicate rows get the same number of copies, as do
    rows with a null id within a source. Sampling ignores the text, even if null or very long.
    Input columns keep their values even if their names collide with columns added during mixing.
    """
    packed_df = docs.select("doc_id", "source", struct("*").alias("document"))
    return jobs.balance_sources(packed_df).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, source, copy, shuffle_key, token_ids, n_tokens``.

    Duplicate rows are encoded once and then numbered as in the mixing stage, so ``doc_id`` and
    ``copy`` identify a row. Each file is sorted by ``shuffle_key``, which gives the mixing order.
    Null texts have no tokens, long texts are not truncated, and other columns are dropped.
    """
    copy_counts_df = docs.groupBy("doc_id", "source").count()
    (max_copies,) = copy_counts_df.agg(F.max("count")).first()
    encoded_df = (
        docs.groupBy("doc_id", "source", "text")
        .agg(count("*").alias("n_copies"))
        .withColumn("token_ids", jobs.load_tokenizer().encode("text"))
    )
    return (
        explode_copies(encoded_df, max_copies)
        .select("doc_id", "source", "copy", "shuffle_key", "token_ids")
        .withColumn("n_tokens", size("token_ids"))
        .sortWithinPartitions("shuffle_key")
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], input_dir: str
) -> DataFrame:
    """Apply the stages in order to the ``documents`` table in ``input_dir``.

    Intermediate results are materialized as Parquet in the shared directory, so losing an executor
    requires recomputing at most part of one stage.
    """

    def run() -> DataFrame:
        docs = jobs.read_table(spark, input_dir, "documents")
        for index, (_, stage) in enumerate(stages):
            docs = stage(spark, materialize(docs) if index else docs, input_dir)
        return docs

    return run_with_cleanup(run)
