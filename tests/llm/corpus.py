"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq

from tests.building import make_arrow_table, frame
from wattloom.llm.tables import CORPUS_TABLES

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "12 34 !!",
    "É é İ ß Σ 漢字 😀",
    "a\u00a0b\x00c\x1cd",
]
# Column names used internally by the operators.
CONFLICTING_COLUMNS = (
    "row rank start stop node parent label bucket pivot tile words window stretches repeats scan "
    "given token address page rule verdict host score length piece digest turns section count"
).split()


def generate_text(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    lengths = (rng.randint(1, 11) for _ in range(n_words))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1) + "!"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'x' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_edge_case_documents(spark, texts: dict[int, str | None]):
    """Build a multi-partition DataFrame with conflicting columns and duplicate and null-ID rows."""
    longest_doc_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    invalid_rows = [
        (longest_doc_id, texts[longest_doc_id]),
        (longest_doc_id, None),
        (None, texts[longest_doc_id]),
    ]
    return with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, [*texts.items(), *invalid_rows])
    ).repartition(3)


def assign_random_ids(rng: Random, texts: list[str | None]) -> dict[int, str | None]:
    """Assign random IDs to the texts, including the minimum and maximum int64 values."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))
