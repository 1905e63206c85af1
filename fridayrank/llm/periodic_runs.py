"""Detect periodic runs (consecutively repeated word sequences) and collapse them to one period.

These runs come from degenerate generator output, spam and broken templates, and a model trained
on them learns to repeat itself too. ``catchers`` detects them in a single pass over each text.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from fridayrank.llm.arrays import map_texts
from fridayrank.llm.catchers import Run, RunDetector, RunRule
from fridayrank.llm.words import encode_utf8

_WORD = re.compile(rb"\S+")
_RUNS_TYPE = pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
_RESULT_TYPE = pa.struct({"runs": _RUNS_TYPE, "collapsed": pa.binary()})


def collapse_runs(
    docs: DataFrame, rule: RunRule = RunRule(), *, text_col: str = "text"
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns for each text, overwriting them if they exist.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. ``runs`` lists the
    ``start, length, period`` of every maximal run that satisfies the rule, ordered by start and
    period; runs may overlap and nest. ``collapsed`` omits every word after the first period of any
    run and preserves all other spacing. A null text has no runs and stays null.

    Texts are never truncated. Rows are processed independently without a shuffle, so duplicate
    rows are preserved and empty input gives empty output.
    """

    def collapse_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text in encode_utf8(texts):
            detector = RunDetector(rule)
            detector.extend(text.split())
            runs = detector.runs()
            results.append((runs, remove_repeats(text, runs) if runs else None))
        return pa.array(results, _RESULT_TYPE)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def periodic_runs(texts: pa.Array) -> pa.Array:
        return map_texts(collapse_batch, texts)

    result = periodic_runs(text_col)
    collapsed = coalesce(result["collapsed"].cast("string"), text_col)
    return docs.withColumns({"runs": result["runs"], "collapsed": collapsed})


def remove_repeats(text: bytes, runs: Sequence[Run]) -> bytes:
    """Remove the words after each run's first period, along with their leading whitespace."""
    word_ends = [word.end() for word in _WORD.finditer(text)]
    segments, offset = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        segments.append(text[offset : word_ends[start - 1]])
        offset = max(offset, word_ends[end - 1])
    return b"".join([*segments, text[offset:]])


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact ``length / period``, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        repeats_more = run["length"] * best["period"] > best["length"] * run["period"]
        return when(repeats_more, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarize_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return one summary row per ``doc_id, text`` row, for auditing ``collapse_runs`` on a corpus.

    Each row has ``n_runs``, the ``start, length, period`` of the ``most_repeated_run``, its repeat
    count times 1000 as ``exponent_milli``, and two SHA-256 digests: one over a
    ``start,length,period`` line per run, and one over the remaining words joined by single spaces.
    Null texts are treated as empty.
    """
    best = col("best")
    lines = transform(
        "runs", lambda run: concat_ws(",", *(run[name] for name in Run._fields))
    )
    runs_csv = array_join(array_append(lines, ""), "\n")
    normalized_text = trim(
        regexp_replace(coalesce("collapsed", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return (
        collapse_runs(docs.select("doc_id", "text"), rule)
        .withColumn("best", most_repeated_run("runs"))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "best.*",
            call_function("div", 1000 * best["length"], best["period"]).alias(
                "exponent_milli"
            ),
            sha2(runs_csv, 256).alias("runs_sha256"),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )
