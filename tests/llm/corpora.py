"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow.parquet as pq

from cardsieve.sources.tables import create_small_dataframe

# Possible input column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key_id",
    "key_hash",
    "data",
    "origin",
    "count",
    "size",
    "bucket",
    "family",
    "class_id",
    "row",
    "seeds",
    "tokens",
    "coverage",
    "score",
    "positive",
    "quality",
    "host",
    "declared",
    "evidence",
    "token",
    "secrets",
    "payload",
    "_salt",
)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstuvw"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstuvw"
) -> str:
    return " ".join(words(rng, n_words, alphabet))


def random_cjk_text(rng: random.Random, n_chars: int) -> str:
    """Generate a random string of Han characters and kana."""
    return "".join(
        map(
            chr,
            rng.choices([*range(0x3041, 0x3097), *range(0x4E00, 0x5000)], k=n_chars),
        )
    )


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame, adding a dummy column for each missing name in `CONFLICTING_COLUMN_NAMES`."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    extra_columns = {
        name: "other" for name in CONFLICTING_COLUMN_NAMES if name not in column_names
    }
    full_schema = ", ".join([schema, *(f"{name} string" for name in extra_columns)])
    return create_small_dataframe(
        spark,
        [dict(zip(column_names, row)) | extra_columns for row in rows],
        full_schema,
    ).repartition(3)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, very long and duplicate texts, and null, extreme and duplicate IDs."""
    rng = random.Random(first_id)
    duplicate_text = random_text(rng, 70)
    long_text = "\n".join(random_text(rng, 40) for _ in range(5000))
    texts = [None, "", " \n\t\n", "x", "naïve 😀 日本語\0\r\n", "a" * 5000, long_text]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 50, duplicate_text)] * 2,
        *[(first_id + 51, random_text(rng, 60)) for _ in range(2)],
        *[(None, random_text(rng, 60)) for _ in range(2)],
        (-(2**63), random_text(rng, 50)),
        (2**63 - 1, random_text(rng, 50)),
    ]


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
