"""Periodic run detection tests. All texts are synthetic and intentionally repetitive."""

import hashlib
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fridayrank.llm.catchers import RunDetector, RunRule
from fridayrank.llm.periodic_runs import collapse_runs, summarize_runs
from tests.compare import assert_rows_equal, values
from tests.llm.made_up import DOCS_SCHEMA, generate_text


def brute_force_runs(words, rule=RunRule()):
    """Find runs by checking every period at every offset, keeping each span's smallest period."""
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 3 + 1):
        match_mask = np.concatenate(
            [[0], token_ids[period:] == token_ids[:-period], [0]]
        )
        starts, ends = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).T
        meets_min_length = ends + period - starts >= max(
            rule.min_words, rule.min_repeats * period
        )
        for start, end in zip(
            starts[meets_min_length].tolist(),
            ends[meets_min_length].tolist(),
            strict=True,
        ):
            period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def brute_force_summary(doc_id, words):
    runs = brute_force_runs(words)
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    most_repeated = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    run_stats = (
        (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
        if most_repeated
        else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    collapsed = b" ".join(
        word for n, word in enumerate(words) if n not in dropped_indices
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(hashlib.sha256(x).hexdigest() for x in (serialized_runs, collapsed)),
    )


def generate_nested_repeats(rng, depth=3):
    words = rng.choices("ab", k=rng.randrange(4))
    for _ in range(depth and rng.randrange(1, 3)):
        pattern = generate_nested_repeats(rng, depth - 1)[:40]
        words += (pattern * 12)[: rng.randrange(1 + rng.choice([4, 12]) * len(pattern))]
    return words


def run_detector(words, rule=RunRule()):
    detector = RunDetector(rule)
    detector.extend(words)
    return detector


@settings(max_examples=400)
@given(st.integers(0, 10**6), st.integers(0, 60), st.integers(3, 5))
def test_incremental_detection_matches_brute_force(seed, min_words, min_repeats):
    rng = Random(seed)
    rule = RunRule(min_words, min_repeats)
    words = generate_nested_repeats(rng)
    split_index = rng.randint(0, len(words))
    detector = run_detector(iter(words[:split_index]), rule)
    assert detector.runs() == brute_force_runs(words[:split_index], rule)
    detector.extend(words[split_index:])
    assert detector.runs() == brute_force_runs(words, rule)


@pytest.mark.parametrize("period", [1, 7, 8, 9, 15, 16, 17, 31, 32, 63])
def test_min_run_length_is_exact_at_every_offset(period):
    length = max(24, 3 * period)
    for start in range(130):
        words = [*range(-start, 0), *(n % period for n in range(length))]
        assert run_detector(words).runs() == [(start, length, period)]
        assert run_detector([*words[:-1], "other"]).runs() == []


def make_fibonacci_word(min_length):
    previous, word = "a", "ab"
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize(
    "text",
    [
        "a" * 60_000,
        "a" * 33_000 + "b" + "a" * 32_000,
        "a" * 30_000 + "b" + "a" * 35_000,
        ("aabac" * 3000 + "d") * 4,
        make_fibonacci_word(40_000),
    ],
    ids=len,
)
def test_near_periodic_input_takes_n_log_n_comparisons(text):
    assert run_detector(text).words_compared < 2 * len(text) * np.log2(len(text))


def test_summary_matches_brute_force(frame):
    rng = Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "a " * 24 + "b " * 24,
        "a A " * 12,
        "x\xa0x\x1f" * 40,
        "é\0 " * 30,
    ]
    for _ in range(150):
        separators = [" ", " ", "  ", "\n", "\r\n", "\t", "\v", "\f"]
        texts.append(
            "".join(
                rng.choice(separators) + word for word in generate_nested_repeats(rng)
            )
        )
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    expected = [
        brute_force_summary(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    assert_rows_equal(summarize_runs(frame(rows, DOCS_SCHEMA)), expected)


def test_collapse_preserves_whitespace_and_other_columns_in_single_pass(
    spark, frame, tmp_path
):
    long_text = generate_text(Random(2), 100_000)
    texts = [
        None,
        " as\n\nit  was ",
        "Title\n\n" + "buy now " * 20 + "\nEnd\n",
        f"{long_text}\n" * 3,
    ]
    rows = [(n, text, 1, 2) for n, text in enumerate(texts)]
    frame(rows, "n int, body string, runs int, text int").write.parquet(
        f"{tmp_path}/rows"
    )
    result = collapse_runs(spark.read.parquet(f"{tmp_path}/rows"), text_col="body")
    assert values(result, "collapsed", "n") == [
        *texts[:2],
        "Title\n\nbuy now \nEnd\n",
        f"{long_text}\n",
    ]
    assert values(result, "runs", "n") == [
        [],
        [],
        [(1, 40, 2)],
        [(0, 300_000, 100_000)],
    ]
    assert values(result, "text") == [2] * 4
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("periodic_runs(") == 1 and "Exchange" not in plan


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError, match="min_repeats"):
        RunRule(min_repeats=2)
