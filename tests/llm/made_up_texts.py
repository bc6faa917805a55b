"""Synthetic test documents: random text, near-duplicates and edge-case rows."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from barsmith.llm.batches import SLICE_BYTES
from barsmith.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "ÄÖ İß ǅ 中文 😀 e\N{COMBINING ACUTE ACCENT}",
    "a\xa0b\x85c\x1cd e",
]


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnoprstuvwé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def add_typos(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "ab😀"
) -> str:
    for _ in range(n_edits):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def make_multi_slice_text(rng: random.Random) -> str:
    return make_random_text(rng, SLICE_BYTES // 4)


def make_documents_df(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame from a list of texts or an id-to-text dict, in random order over a few partitions."""
    texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in texts_by_id.items()
    ]
    random.Random(0).shuffle(rows)
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_input_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_input_rows(data_dir)}


def collect_by_doc_id(df, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple for multiple columns. Fails on duplicate ids."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def cluster_by_brute_force(values: dict, is_match) -> dict[int, int]:
    cluster_ids = {}
    for root in sorted(values):
        stack = [] if root in cluster_ids else [root]
        cluster_ids.setdefault(root, root)
        while stack:
            current = values[stack.pop()]
            neighbours = [
                node
                for node in values
                if node not in cluster_ids and is_match(current, values[node])
            ]
            cluster_ids.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return cluster_ids
