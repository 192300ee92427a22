"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit


def generate_text(seed, n_words, vocabulary=400):
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ré", "da", "ß"]
    words = [
        "".join(
            syllables[int(digit)] for digit in f"{int(vocabulary ** rng.random()):o}"
        )
        for _ in range(n_words)
    ]
    return "".join(word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÄÖ İstanbul ΟΔΟΣ no\u00a0break\x1cfile\x85next \u2003em 😀😀 \x00 nul",
    "a a a a a a a a",
    "same line\nsame line\n\n \nsame line\r\n",
    "x" * 30_000,
    generate_text(1, 60_000),
    generate_text(2, 80),
    generate_text(2, 80),
]

# The edge-case texts, plus a duplicate row, an ID with two texts, null IDs and a null source.
EDGE_CASE_ROWS = [
    *((doc_id, text, f"s{doc_id % 2}") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (20, generate_text(3, 70), "s0"),
    (20, generate_text(3, 70), "s0"),
    (20, generate_text(4, 70), None),
    (None, generate_text(5, 70), None),
    (None, None, None),
]

# Column names that the operators use internally.
HELPER_COLUMN_NAMES = (
    "id key row size label block learn urn name target shard epoch place masked score "
    "text_hash tokens count word new_spans new_kept tree vector"
).split()


def split_words(text, lower=False):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased if lower else text or "")


def documents(spark, rows):
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def make_numbered_documents(spark, texts):
    return documents(spark, [(doc_id, text, "s") for doc_id, text in enumerate(texts)])


def with_conflicting_columns(df, *names):
    """Add string columns that collide with helper columns and ``names``, plus a dotted name."""
    return df.select(
        "*", *(lit(f"own {n}").alias(n) for n in (*HELPER_COLUMN_NAMES, *names, "a.b"))
    )


def assert_colliding_columns_preserved(rows):
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in (*HELPER_COLUMN_NAMES, "a.b")
    )


def to_multiset(rows):
    return Counter(map(tuple, rows))


def write_edge_case_corpus(source, target):
    edge_case_vectors = [
        None,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
        [0.0] * 64,
    ]
    edge_case_urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://WWW.Example.ORG/en/12?x=/es/",
        "https://example.org",
        "https://notexample.org/es/1",
        "https://example.org:80/es/",
        "a://com/de/#/fr/",
        "https://shop.com?u=https://example.org/es/",
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 9000 + n, "text": text, "source": [None, "src1", "Ünï"][n % 3]}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [
            {"doc_id": 9000},
            {"doc_id": 9001, "quality": 0},
            {"doc_id": -1, "toxic": 1},
        ],
        "embeddings": [
            {"vec_id": 9000 + 25 * n, "embedding": vector}
            for n, vector in enumerate(edge_case_vectors + [[0.125] * 64] * 8)
        ],
        "pages": [
            {"page_id": 9000 + n, "url": url} for n, url in enumerate(edge_case_urls)
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target / f"{name}.parquet")
    return str(target)
