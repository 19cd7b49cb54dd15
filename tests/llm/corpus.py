"""Small test corpora. All texts in this module are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderfeed.sources.extracts import extract_path

DOCUMENT_TYPES = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# The operators' output and intermediate column names, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "row key order place rank digest winner size copies target rate draw node verdict Score "
    "rejected origin spans removed_lines length offset sequence_id lot row_no shard slot part "
    "host path rule tokens number before system slice_no _hash _keys a.b"
).split()


def generate_text(seed: int, words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    letters = "abdeghiklmnorstu"
    random_words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[k : k + words_per_line])
        for k in range(0, words, words_per_line)
    )


def make_document(doc_id, text, lang="xx", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def numbered(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\n\x0b\x0c\r", lang=None),
    make_document(4, generate_text(1, 60), source=None),
    make_document(4, generate_text(1, 60), source=None),
    make_document(5, generate_text(1, 60).replace(" ", "  ")),
    make_document(6, generate_text(2, 40_000), source="books"),
    make_document(
        7,
        "Ünïcödé 😀 𐐀 中文\u00a0text\u2003with \x00 odd <|endoftext|> parts\r\n",
        source="É",
    ),
    make_document(8, "word"),
    make_document(8, generate_text(3, 50)),
    make_document(-9, "1234 5678 !!!", source=""),
    make_document(None, generate_text(3, 50)),
    make_document(None, generate_text(4, 50)),
    make_document(None, None, lang=None, source=None),
    make_document(2**62, "a" * 50_000),
]


def make_df(
    spark, rows: list[dict], partitions: int = 3, schema: pa.Schema = DOCUMENT_TYPES
):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        partitions
    )


def with_colliding_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(extract_path(data_dir, table)).to_pylist()


def run_on_documents(sql: str, rows: list[dict]) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows, DOCUMENT_TYPES))
        return pa.table(connection.sql(sql)).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def to_multiset(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
