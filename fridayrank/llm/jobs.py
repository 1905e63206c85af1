"""Jobs that apply the corpus operators to the tables in an input directory.

Every job reads full tables and full texts, ignores unused columns regardless of their names, and
returns no rows for an empty table. Row-wise jobs preserve duplicate rows and treat rows with a
null id like any other. Character-level operations treat invalid UTF-8 bytes as replacement
characters.
"""

import hashlib
import os
import secrets
import warnings
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    crc32,
    floor,
    format_string,
    isnull,
    length,
    raise_error,
    size,
    substring_index,
    transform,
    when,
)

from fridayrank.llm.arrays import Ragged, portions
from fridayrank.llm.bpe import WordTokenizer
from fridayrank.llm.fingerprints import MinHasher, fingerprint_hex
from fridayrank.llm.jaccard import jaccard_join
from fridayrank.llm.lexical_search import lexical_search
from fridayrank.llm.licenses import scan_licenses
from fridayrank.llm.mixing import mix_sources, compute_repetition_rates
from fridayrank.llm.near_vectors import near_duplicate_vectors
from fridayrank.llm.periodic_runs import collapse_runs
from fridayrank.llm.pseudonyms import pseudonymize
from fridayrank.llm.quality import document_statistics, fit_quality
from fridayrank.llm.search import top_k_search
from fridayrank.llm.toxicity import ToxicityModel, fit_toxicity
from fridayrank.llm.vectors import is_finite
from fridayrank.llm.warc import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    read_warc,
    write_warc,
)
from fridayrank.llm.words import encode_utf8
from fridayrank.storage.scratch import materialize, resolve_output_folder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
# Spark config that holds the pseudonymization key. Spark redacts the value based on this name.
PSEUDONYM_KEY_CONF = "spark.fridayrank.pseudonym.secret"
# Fallback environment variable, used when the Spark config is not set.
PSEUDONYM_KEY_ENV_VAR = "FRIDAYRANK_PSEUDONYM_KEY"

_QUANTIZATION_STEPS = 256
_IDS_PER_BATCH = 1 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def nearest_embeddings(
    spark: SparkSession, input_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` matches for each embedding whose id is a multiple of ``query_every``.

    All embeddings are searched. Components are quantized to ``floor(256 * x)``, which makes scores
    and ties exact.
    """
    quantized = transform(
        "embedding", lambda x: floor(_QUANTIZATION_STEPS * x.cast("double"))
    )
    vectors = (
        read_table(spark, input_dir, "embeddings")
        .where(is_finite("embedding"))
        .select("vec_id", quantized.alias("embedding"))
    )
    return top_k_search(vectors.where(col("vec_id") % query_every == 0), vectors, k)


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's links, near-duplicate group and keep flag, computed per label."""
    return near_duplicate_vectors(
        read_table(spark, input_dir, "embeddings"), group_col="label"
    )


def benchmark_matches(spark: SparkSession, input_dir: str, *, k: int = 20) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, to detect test data leakage."""
    tables = [read_table(spark, input_dir, name) for name in ("documents", "benchmark")]
    return lexical_search(*tables, k)


def collapsed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's periodic runs, and its text with every run collapsed to one period."""
    docs = collapse_runs(read_table(spark, input_dir, "documents"))
    return docs.select("doc_id", col("collapsed").alias("text"), "runs")


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, and all notices with their wording differences."""
    scanned = scan_licenses(read_table(spark, input_dir, "documents"))
    return scanned.select("doc_id", "licenses", "findings")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels is held out for evaluation.

    Null text is scored as empty text, and ``held_out`` is null when the id is null.
    """
    docs = read_table(spark, input_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, input_dir, "labels"))
    return _predictions(
        docs, _is_toxicity_holdout(), model.score("text"), TOXICITY_THRESHOLD
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier on the labels that are not held out."""
    return fit_toxicity(docs, labels.where(~_is_toxicity_holdout()))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality. A fifth of the labels is held out for evaluation.

    The texts are read once. Null or conflicting labels are ignored. Null text is scored as empty
    text, and ``held_out`` is null when the id is null.
    """
    held_out = _assign_fold(5) == 0
    docs = read_table(spark, input_dir, "documents")
    doc_stats = materialize(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )
    labels = (
        read_table(spark, input_dir, "labels")
        .where(~held_out)
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    model = fit_quality(doc_stats.join(labels, "doc_id"))
    return _predictions(
        doc_stats, held_out, model.score("statistics"), QUALITY_THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return jaccard_join(read_table(spark, input_dir, "documents"))


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample and shuffle the documents to downweight large sources and upweight small ones."""
    return balance_sources(read_table(spark, input_dir, "documents"))


def balance_sources(docs: DataFrame) -> DataFrame:
    """Build one epoch, weighting each source by the square root of its document count."""
    return mix_sources(
        docs, compute_repetition_rates(docs, temperature=2.0, epochs=1.0)
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint in hexadecimal."""
    docs = read_table(spark, input_dir, "documents")
    fingerprints = docs.select(
        "doc_id", MinHasher().fingerprint("text").alias("fingerprint")
    )
    return fingerprints.withColumn("fingerprint", fingerprint_hex("fingerprint"))


def archive_pages(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages in ``<output_dir>/warc`` and return an index read from the archives.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records.
    The job fails if any record fails verification.
    """
    warc_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_table(spark, input_dir, "pages"), warc_dir)
    headers = col("headers")
    failure = raise_error(format_string("%s at byte %d: %s", "path", "offset", "error"))
    content_length = col("http_headers")["content-length"].cast("long")
    is_revisit = col("record_type") == "revisit"
    verified = read_warc(spark, warc_dir).where(
        when(isnull("error"), True).otherwise(failure)
    )
    return verified.select(
        headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[REFERS_TO_PAGE_ID_HEADER.lower()].cast("long").alias("refers_to"),
    )


def pseudonymized_documents(
    spark: SparkSession, input_dir: str, *, key: str | None = None
) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the PII types that were replaced."""
    docs = pseudonymize(
        read_table(spark, input_dir, "documents"), key or get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", "replaced", size("replaced").alias("n_replaced")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the Spark config or environment, or warn and fall back to a random key.

    A random key is equally secure, but its pseudonyms are consistent only within this process.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None) or os.environ.get(
        PSEUDONYM_KEY_ENV_VAR
    )
    if not key:
        message = f"Set {PSEUDONYM_KEY_CONF}, or every run gives other pseudonyms"
        warnings.warn(message, stacklevel=2)
    return key or _get_random_key()


@cache
def _get_random_key() -> str:
    return secrets.token_hex()


def token_digests(
    spark: SparkSession, input_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the SHA-256 of both results.

    The ids are hashed as little-endian unsigned 32-bit integers, and the decoded text as UTF-8.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def compute_digests(token_ids: pa.Array) -> pa.Array:
        ids = Ragged.from_arrow(token_ids)
        payloads = [
            (row.astype("<u4") for row in ids),
            encode_utf8(tokenizer.decode_batch(token_ids)),
        ]
        hashes = [
            [hashlib.sha256(row).hexdigest() for row in rows] for rows in payloads
        ]
        return pa.StructArray.from_arrays(
            [ids.sizes, *hashes], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests_udf(token_ids: pa.Array) -> pa.Array:
        row_slices = portions(np.diff(token_ids.offsets), _IDS_PER_BATCH)
        return pa.concat_arrays(
            [compute_digests(token_ids[row_slice]) for row_slice in row_slices]
        )

    # Spark runs directly chained UDFs in one Python worker, so the ids never enter the JVM.
    summary = digests_udf(tokenizer.encode("text")).alias("summary")
    docs = read_table(spark, input_dir, "documents")
    return docs.select("doc_id", summary).select("doc_id", "summary.*")


def load_tokenizer(path: str | None = None) -> WordTokenizer:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return WordTokenizer.from_file(
        path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3) == 1


def _predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
