"""Small corpora with awkward rows. All texts and credentials here are made up for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.spark import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a b c a b c a b",
    "same\nsame\n \n \nsame\r\n\n",
    "no\N{NO-BREAK SPACE}break\x1cfile\x85next \N{EM SPACE} em",
    "ÉCOLE école İ ß ΟΔΟΣ 😀 e\N{COMBINING ACUTE ACCENT} 漢字かな",
    "12345 ... #*$%&|<>",
    "nul\x00inside it's  <|endoftext|>\n\n",
    "x" * 3000,
]
SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="str", lang="str", source="str", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "pages": dict(page_id="int64", url="str", html="str"),
}
# Column names that the operators use internally or in their output.
COLLIDING_COLUMNS = (
    "carried size draw lane rank group identity signals stratum cutoffs kept score fingerprint "
    "secrets n_tokens pieces start length host wrapper copies `a.b`"
).split()


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka ri to mu sel an or ve"
) -> str:
    """Generate synthetic text from random syllables, with twelve words per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + (" " if n % 12 else ".\n") for n, word in enumerate(words, 1))


def create_documents_df(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame. IDs default to a sequence starting at 0."""
    nulls = [None] * len(texts)
    rows = zip(
        ids or range(len(texts)), texts, langs or nulls, sources or nulls, strict=True
    )
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    return create_df(spark, ddl, [(*row, len(row[1] or "")) for row in rows])


def with_colliding_columns(df):
    """Add columns whose names may collide with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in COLLIDING_COLUMNS))


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        schema = pa.schema(list(columns.items()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet", 40
        )
    return str(corpus_dir)


def write_edge_case_corpus(corpus_dir: Path) -> str:
    """Write clean text (IDs 0-199), noisy text (200-219), duplicates, a secret and edge cases."""
    texts = [generate_prose(n, 60 + n) for n in range(200)]
    texts += [generate_prose(n, 80).replace(" ", "### ") for n in range(200, 220)]
    texts += [
        texts[0],
        texts[0].upper(),
        f"{generate_prose(222, 70)} password=made9up7secret ",
    ]
    texts.append(generate_prose(1, 30_000))
    rows = [
        (
            n,
            text,
            "aa" if n % 9 else None,
            f"s{n % 4}" if n % 11 else None,
            len(text or ""),
        )
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [rows[5], rows[5], (6, generate_prose(906, 90), "aa", "s0", None)]
    rows.append((None, generate_prose(907, 90), None, None, None))
    labels = [(n, int(n < 200), 0) for n in range(0, 220, 2)]
    labels += [labels[0], (3, None, None), (None, 1, 0), (9999, 0, 1)]
    page = (1, "https://site.example/1", "<article><p>Hello</p></article>")
    pages = [
        page,
        page,
        (2, None, "<p>No address"),
        (None, "https://site.example/2", None),
    ]
    return write_corpus(corpus_dir, documents=rows, labels=labels, pages=pages)


def run_duckdb_query(corpus_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against a corpus directory and return the rows as dicts."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]
