"""Generators for test texts and tables. All data is synthetic, including insults and PII."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"
INSULTS = ("blockhead", "nitwit", "dunce")

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Added to every table to test for collisions with column names that the operators use.
COLLIDING_COLUMN_NAMES = (
    "id key size score label rank rate copy n_copies shuffle_key statistics findings licenses"
    " replaced content original row document first count summary n_tokens held_out"
    " runs collapsed best digest group vector node copies kept n_links component_id terms length"
).split()


def words(rng: Random, count: int, vocab_size: int = 3000) -> list[str]:
    return [_number_to_word(rng.randrange(vocab_size)) for _ in range(count)]


def generate_text(rng: Random, n_words: int = 60) -> str:
    return " ".join(words(rng, n_words))


def edited(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` random word replacements, insertions or deletions."""
    tokens = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return " ".join(tokens)


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written with no rows."""
    for name, columns in _TABLE_SCHEMAS.items():
        schema = pa.schema(columns | dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.string()))
        rows = [(*row, *COLLIDING_COLUMN_NAMES) for row in tables.get(name, [])]
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(1)
    long_text = generate_text(rng, 300_000)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "\0",
        "ß 🙂 é",
        "x" * 200_000,
        long_text,
        long_text,
    ]
    texts += [generate_text(rng) for _ in range(20)]
    documents = [
        (n, text, "en", f"s{n % 2}", len(text or "")) for n, text in enumerate(texts)
    ]
    documents += [
        documents[-1],
        (None, "no id", None, None, None),
        (None,) * 5,
        (50, *[None] * 4),
    ]
    labels = [(n, n % 2, n // 2 % 2) for n in range(len(texts))]
    vectors = [
        [1, 0],
        None,
        [],
        [None, 1],
        [float("nan"), 1],
        [float("inf")],
        [1],
        [1e30, 1],
    ]
    return {
        "documents": documents,
        "labels": [
            *labels,
            labels[-1],
            (9, 0, 1),
            (10, None, None),
            (None, 1, 1),
            (99, 7, 7),
        ],
        "embeddings": [*enumerate(vectors), (0, [1, 0]), (None, [1, 1]), (50, None)],
        "benchmark": [*enumerate(texts[:8]), (3, "one"), (None, "no"), (None, None)],
        "pages": [
            *[(n, f"http://example.com/{n}", text) for n, text in enumerate(texts)],
            *[(50, None, "one")] * 2,
            (None, None, None),
        ],
    }


def _number_to_word(number: int) -> str:
    syllables = "ba de fi go ku la me no pi ra su ti vo za".split()
    return "".join(syllables[number // 14**pos % 14] for pos in range(3))
