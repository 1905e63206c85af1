"""Pipeline that turns raw documents into a clean, deduplicated, balanced and tokenized corpus."""

from pyspark.sql import DataFrame, SparkSession

from fridayrank.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("pseudonyms", stages.replace_personal_data),
    ("source_mixing", stages.mix_to_target_weights),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` in order to the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, STAGES, sf_dir)
