from __future__ import annotations

import os
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from pennyloom.llm.bpe import Tokenizer
from pennyloom.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.fixture(scope="session")
def corpus(snapshots: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest snapshot's corpus with synthetic edge-case rows added to each table, and return its path."""
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{snapshots}/sf0.001/{name}.parquet") for name in TABLES
    }
    first_text = tables["documents"]["text"][0].as_py()
    page = "<p>é</p>" * 200
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        first_text,
        first_text.upper(),
        f"{random_text(Random(0), 60_000)}\n{first_text}",
        "CC cc by by CC-BY",
    ]
    vector = tables["embeddings"]["embedding"][0].as_py()
    vectors = [
        None,
        [0.0] * 64,
        [float("nan")] * 64,
        vector,
        [2 * value for value in vector],
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 9000 + i, "text": text} for i, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": 9000, "toxic": 0},
            {"doc_id": 9001},
            {"doc_id": 99_999, "toxic": 1},
        ],
        "pages": [
            {"page_id": i - 3, "url": url, "html": html}
            for i, (url, html) in enumerate(
                [(None, page), ("http://a.example/x y\r\nWARC-Type: z", page)]
            )
        ]
        + [
            {"page_id": 9000 + i, "html": html}
            for i, html in enumerate(2 * [None, "é" * 500, "x" * 999])
        ],
        "embeddings": [
            {"vec_id": 9000 + i, "embedding": values}
            for i, values in enumerate(vectors)
        ],
    }
    for name, table in tables.items():
        combined = pa.concat_tables(
            [pa.Table.from_pylist(extra_rows[name], table.schema), table]
        )
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                combined[part::2], folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


@pytest.fixture(scope="session")
def corpus_sql(corpus: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet/*.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus_sql: duckdb.DuckDBPyConnection) -> dict[int, str | None]:
    return dict(corpus_sql.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs with the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
