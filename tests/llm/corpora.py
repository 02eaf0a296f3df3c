"""Small test corpora. All texts are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "...",
    "Ünï\u00a0cödé İ ΣΑΣ 𝔚 漢字\x00\x1c end",
    "a\vb\fc  d\n\ne",
]
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "row",
    "start",
    "end",
    "count",
    "digest",
    "id_hash",
    "text_hash",
    "stretch",
    "node",
    "place",
    "label",
]


def make_unique_words(seed, length):
    """Generate a random word sequence that is unlikely to share a passage with that of any other seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouö"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def make_texts_with_duplicates():
    """Build duplicates, shared passages near the 35-word and 200-byte thresholds, periodic texts and edge cases."""
    passage = make_unique_words("passage", 60)
    base = make_unique_words("base", 300)
    long_doc = make_unique_words("long", 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *[text(base)] * 3,
        text(base[:100], ["changed"], base[101:]),
        *[
            text(make_unique_words(i, 20 + i), passage, make_unique_words(-i - 0.5, i))
            for i in range(12)
        ],
        *[
            text(
                make_unique_words(f"{size}{marker}", 9),
                make_unique_words(f"run{size}", size),
                [marker],
            )
            for size in (34, 35, 36)
            for marker in "xy"
        ],
        *[
            marker + random.Random(size).randbytes(size).hex()[:size] + marker
            for size in (199, 200, 201)
            for marker in "<>"
        ],
        *[letter + text(make_unique_words("split character", 50)) for letter in "äĤ"],
        text(make_unique_words("twice", 40), ["and"], make_unique_words("twice", 40)),
        "\t\n".join(passage),
        *[
            text(make_unique_words("halves", 70)[:20]),
            text(make_unique_words("halves", 70)[20:40]),
            text(make_unique_words("halves", 70)[:40]),
        ],
        *[
            "z" * 200,
            "q" * 201,
            "ab" * 3000,
            text(["ha"] * 35),
            text(["ho"] * 36),
            text(["tick", "tock"] * 19),
        ],
        text(long_doc, long_doc[5000:5100]),
    ]


def frame(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_colliding_columns(df):
    return df.selectExpr(
        "*",
        *[f"'mine' AS {name}" for name in INTERNAL_COLUMN_NAMES],
        "'mine' AS `dotted.name`",
    )


def assert_colliding_columns_preserved(rows):
    assert {
        row[name] for row in rows for name in [*INTERNAL_COLUMN_NAMES, "dotted.name"]
    } == {"mine"}


def write_corpus(output_dir, texts=(), **tables):
    """Write ``documents`` from texts and the other corpus tables from lists of dicts. Omitted tables are empty."""
    Path(output_dir).mkdir(exist_ok=True)
    tables["documents"] = [
        {"doc_id": i, "text": doc, "source": "test", "n_chars": doc and len(doc) or 0}
        for i, doc in enumerate(texts)
    ]
    for name, types in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(types)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def load_embeddings_with_edge_cases(data_dir):
    """Load the sample embeddings as dicts and add synthetic invalid vectors, duplicate vectors and null labels."""
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    base_vector = rows[7]["embedding"]
    edge_cases = [
        None,
        *[[value, *base_vector[1:]] for value in (None, math.nan, math.inf, -math.inf)],
        [-0.0] * len(base_vector),
    ]
    unlabelled = zip(range(-20, -180, -1), [*edge_cases, *[base_vector] * 20])
    duplicates = [
        {"vec_id": 10**6 + i, "embedding": base_vector, "label": i % 2 or None}
        for i in range(150)
    ]
    return (
        rows
        + duplicates
        + [
            {"vec_id": vec_id, "embedding": vector, "label": None}
            for vec_id, vector in unlabelled
        ]
    )


def collect_sorted_by_id(df, n_columns=None):
    """Collect rows sorted by the first column, dropping that column and keeping up to ``n_columns`` others."""
    return [
        tuple(row[1:][:n_columns])
        for row in sorted(df.collect(), key=lambda row: row[0])
    ]
