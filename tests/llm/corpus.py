"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.compare import collect_rows

_ID, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row words word hash count key block spans document node shard weight a.b".split()
)


def generate_text(seed, num_words):
    """Generate ``num_words`` random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvw", k=6)) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "12 + 34 = 46",
    " a b c a b c a b\n\n a b c a b c a b\n \n \nx\r\nx\r\nx",
    "no\u00a0break \u2003 🌧 e\u0301 ΟΔΟΣ \x1c <|endoftext|> #*$%&|<> it's\x00",
    "same " * 3000,
    "\n".join(generate_text(line, 20) for line in range(1000, 1020)),
    "\n".join(generate_text(line, 20) for line in range(2000)),
]
EDGE_CASE_DOCUMENTS = [
    {"doc_id": doc_id, "text": text, "lang": None, "source": None, "n_chars": None}
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, 2**40)
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def read_rows(directory, table):
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def write_corpus(directory, **tables):
    """Write all corpus tables to ``directory``. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def create_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame that includes ``CONFLICTING_COLUMNS``. IDs default to 0, 1, ..."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), _ID),
        "text": pa.array(texts, _TEXT),
    }
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(2).select("*", *extra_columns)
    )


def evaluate_column(spark, column, texts):
    """Evaluate a column expression over ``text`` and return the results in input order."""
    rows = collect_rows(
        create_documents_df(spark, texts).select("doc_id", column.alias("value"))
    )
    return [row["value"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
