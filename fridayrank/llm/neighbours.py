"""Compare each document's fingerprint with those of an edited version and of the next document.

The next document by id serves as an unrelated baseline, so the two similarity scores show how
well fingerprints distinguish edited copies from unrelated documents in a given corpus.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lead,
    length,
    lit,
    posexplode,
    sha2,
    struct,
)

from fridayrank.frames import literal_frame
from fridayrank.llm.fingerprints import MinHasher, fingerprint_hex
from fridayrank.llm.tasks import get_shuffle_partitions

RANGES_PER_TASK = 16


def build_similarity_report(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Score the similarity of ``text`` to ``edited`` and ``next_text`` for each ``doc_id`` row.

    Returns the text's ``n_chars``, the SHA-256 of the edited text, both fingerprints in hexadecimal
    and the similarities ``near_edited`` and ``near_next``. Null texts are treated as empty, long
    texts are not truncated, duplicate rows are preserved and other columns are ignored.
    """
    fingerprints = docs.fillna("", ["text", "edited"]).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        hasher.fingerprint("text").alias("own"),
        hasher.fingerprint("edited").alias("of_edited"),
        hasher.fingerprint("next_text").alias("of_next"),
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_hex("own").alias("fingerprint"),
        fingerprint_hex("of_edited").alias("edited_fingerprint"),
        hasher.likeness("own", "of_edited").alias("near_edited"),
        hasher.likeness("own", "of_next").alias("near_next"),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with the ``next_text`` in id order, wrapping around.

    Ids are bucketed into ranges, and the first document of each range is copied to the end of the
    previous range. This needs only one shuffle, and each task processes only its own ranges.
    Null texts become empty, null ids sort first, and ties on id are broken by text.
    """
    spark = docs.sparkSession
    df = docs.select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        coalesce(col("doc_id").cast("double"), lit(float("-inf"))).alias("place"),
    )
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(docs)
    quantiles = df.approxQuantile(
        "place", [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    df = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(df)

    first_ids = sorted(
        df.groupBy("range").agg(F.min(struct("doc_id"))["doc_id"]).collect()
    )
    boundaries = [
        (first_id, first_ids[i - 1][0]) for i, (_, first_id) in enumerate(first_ids)
    ]
    boundaries_df = literal_frame(spark, boundaries, "first long, earlier_range double")
    exploded_df = (
        df.join(
            broadcast(boundaries_df), col("doc_id").eqNullSafe(col("first")), "left"
        )
        .select(
            "doc_id",
            "text",
            posexplode(array("range", "earlier_range")).alias("is_handover", "range"),
        )
        .where(col("range").isNotNull())
    )
    window_spec = Window.partitionBy("range").orderBy("is_handover", "doc_id", "text")
    return (
        exploded_df.withColumn("next_text", lead("text").over(window_spec))
        .where(col("is_handover") == 0)
        .select("doc_id", "text", "next_text")
    )
