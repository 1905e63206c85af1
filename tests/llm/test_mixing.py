import math
from collections import Counter
from itertools import accumulate, count

import pytest
import xxhash
from pyspark.sql.functions import col, lit, when

from fridayrank.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from tests.compare import assert_rows_equal, values


@pytest.fixture(scope="module")
def docs(spark):
    """Build skewed sources: one with 16,000 short docs, two (one null) with 2,000 long docs each."""
    bucket = col("id") % 10
    source = when(bucket < 8, "web").when(bucket == 8, "books").alias("source")
    length = when(bucket < 8, 1).otherwise(4).alias("rate")
    return spark.range(20_000).select(col("id").alias("doc_id"), source, length)


def quantile(probability, rate):
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


def seeded_hash(*parts):
    """Reproduce Spark's xxhash64 over seed 0 followed by strings and longs, skipping nulls."""
    state = xxhash.xxh64_intdigest(bytes(4), 42)
    for part in parts:
        if part is not None:
            data = (
                part.encode() if isinstance(part, str) else part.to_bytes(8, "little")
            )
            state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def compute_expected_copies(keys):
    """Return the copy count for each ``(source, doc_id)`` for one epoch at temperature 2."""
    source_counts = Counter(source for source, _ in keys)
    docs_per_weight = len(keys) / sum(map(math.sqrt, source_counts.values()))
    uniform_draws = (((seeded_hash(*key) % 2**64 >> 12) + 0.5) / 2**52 for key in keys)
    return list(
        map(
            quantile,
            uniform_draws,
            (docs_per_weight / math.sqrt(source_counts[key[0]]) for key in keys),
        )
    )


def test_mixture_matches_python_reference(docs):
    keys = docs.select("source", "doc_id").collect()
    copy_counts = zip(keys, compute_expected_copies(keys), strict=True)
    copies = [(*key, copy) for key, n_copies in copy_counts for copy in range(n_copies)]
    mixed = mix_sources(docs, compute_repetition_rates(docs))
    rows = mixed.select("shuffle_key", "source", "doc_id", "copy").collect()
    assert rows == sorted((seeded_hash(*copy), *copy) for copy in copies)


def test_poisson_quantile_inverts_cdf(frame):
    cases = [
        (p, rate)
        for p in (1e-9, 0.3, 0.7, 0.999999)
        for rate in (1e-3, 1.0, 7.5, 5000.0)
    ]
    df = frame([*cases, (0.5, 0.0)], "p double, rate double")
    result = df.withColumn("k", poisson_quantile(col("p"), col("rate")))
    assert_rows_equal(
        result, [*[(*case, quantile(*case)) for case in cases], (0.5, 0.0, 0)]
    )


def test_rates_reflect_weights_temperature_and_size(docs):
    def compute_rates(*weights, **options):
        return compute_repetition_rates(docs, *weights, **options).select(
            "source", "rate"
        )

    assert_rows_equal(
        compute_rates({"web": 1, None: 3, "absent": 9}), [("web", 0.3125), (None, 7.5)]
    )
    assert_rows_equal(
        compute_rates(temperature=1, epochs=2),
        [("web", 2.0), ("books", 2.0), (None, 2.0)],
    )
    assert_rows_equal(
        compute_rates({"web": 1, "books": 1}, size=col("rate")),
        [("web", 1.0), ("books", 2.0)],
    )
    with pytest.raises(ValueError, match="negative"):
        compute_rates({"web": -1})


def test_mixture_matches_target_weights_with_poisson_counts(docs):
    mixed = mix_sources(
        docs, compute_repetition_rates(docs, {"web": 2, "books": 1, None: 1})
    ).toPandas()
    source_counts = mixed["source"].fillna("none").value_counts().to_dict()
    assert source_counts == pytest.approx(
        {"web": 10_000, "books": 5000, "none": 5000}, rel=0.04
    )
    copy_counts = mixed.query("source == 'books'")["doc_id"].value_counts()
    copy_counts = copy_counts.reindex(range(8, 20_000, 10), fill_value=0)
    assert (copy_counts.mean(), copy_counts.var()) == pytest.approx((2.5, 2.5), rel=0.1)
    assert not mixed.duplicated(["doc_id", "copy"]).any()
    assert (
        mixed.groupby("doc_id")["copy"].transform("size") == mixed["n_copies"]
    ).all()
    assert set(mixed["rate"]) == {1, 4}
    assert abs(mixed["doc_id"].corr(mixed.index.to_series())) < 0.03
    assert (mixed["doc_id"].diff() == 0).sum() < 10


def test_row_order_depends_on_seed_not_query_plan(docs, many_partitions, monkeypatch):
    rates = compute_repetition_rates(docs)
    baseline = mix_sources(docs, rates).collect()
    monkeypatch.setattr("fridayrank.llm.mixing.MAX_BROADCAST_BYTES", 0)
    assert (
        mix_sources(docs.repartition(5).withColumn("copy", lit("x")), rates).collect()
        == baseline
    )
    assert mix_sources(docs, rates, seed=1).collect() != baseline


def test_single_document_can_be_heavily_upsampled(frame):
    docs = frame([(None, "rare"), (1, "unlisted")], "doc_id long, source string")
    mixed = mix_sources(docs, frame([("rare", 20_000.0)], "source string, rate double"))
    copy_indices = values(mixed, "copy", "copy")
    assert copy_indices == list(range(len(copy_indices)))
    assert len(copy_indices) == pytest.approx(20_000, rel=0.04)
