"""Small edge-case corpora for tests. All texts, pages and credentials are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from uptake.execution import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key doc lane group count slot shard fingerprint component_id piece length offset "
    "sequence_id passages parsed deduplicated host cohort draw n id vector dims score rank"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two\twords\n",
    "  not ASCII\u0085space\x1c  x 　 ",
    "ÉCOLE École école İstanbul ſ K 模型 🙂🙂 é \x00 zero",
    "it's they'll  we've\n\n'd 12,345.6   \r\n end  ",
    "1234 5678 !!!",
    "a <|endoftext|> b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ta ri mo ke lu sa no vi"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_documents(seed: int = 3) -> list[tuple]:
    """Build edge-case, long, duplicate, near-duplicate and overlapping texts with shuffled ids."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    article = random_text(rng, 400)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        long_text,
        long_text[5_000:9_000],
        "la " * 500,
        "la " * 40,
    ]
    texts += [article] * 6 + [f"{article} {random_text(rng, 2)}" for _ in range(6)]
    texts += [
        f"{random_text(rng, rng.randrange(30))}\n{passage} {random_text(rng, 20)}"
        for _ in range(10)
    ]
    texts += [random_text(rng, rng.randrange(1, 300)) for _ in range(30)]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 500), len(texts) - 2)]
    rng.shuffle(ids)
    return [
        (
            doc_id,
            text,
            rng.choice([None, "xx", "xx", "xx"]),
            rng.choice([None, "hot"]),
            None,
        )
        for doc_id, text in zip(ids, texts)
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return create_small_df(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd name"]}
    )


def write_table(data_dir: Path, name: str, table: pa.Table) -> str:
    """Write a table as three Parquet files and return ``data_dir`` as a string."""
    (data_dir / f"{name}.parquet").mkdir()
    for part in range(3):
        indices = pa.array(range(part, len(table), 3), pa.int64())
        pq.write_table(
            table.take(indices), data_dir / f"{name}.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    """Return texts keyed by doc_id in ascending order, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
