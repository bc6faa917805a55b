"""Test BPE encoding with chunk reuse against full-text encoding by the tokenizers library."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from barsmith.llm import bpe, queries
from barsmith.llm.vocabulary import Vocabulary
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_multi_slice_text,
    read_input_texts,
    make_random_text,
)

# Fragments with context-dependent tokenization: contractions, special tokens, combining marks and whitespace variants.
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "<|endoftext|>",
    "<|",
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "İ",
    "the",
    "12",
    "!?",
    "中",
]
WHITESPACE_SEPARATORS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\N{EN QUAD}",
    "\N{IDEOGRAPHIC SPACE}",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "chunking", [bpe.Chunking(), bpe.Chunking(window=3, mean_length=9, min_length=1)]
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, chunking):
    rng = random.Random(0)
    passages = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS * 2 + WHITESPACE_SEPARATORS, k=900))
        for _ in range(4)
    ]
    passages += [
        make_random_text(rng, 400),
        make_random_text(rng, 400).replace(" ", ""),
        " " * 700,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(passages)[rng.randrange(99) :] + rng.choice(passages)
            for _ in range(40)
        ),
    ]
    texts += [make_multi_slice_text(rng)] * 2
    tokenizer = load_reference_tokenizer(name)
    vocabulary = Vocabulary(spark, name)
    actual = collect_by_doc_id(
        bpe.decode(
            bpe.encode(make_documents_df(spark, texts), vocabulary, chunking),
            vocabulary,
        ),
        "ids",
        "decoded",
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_finds_repeated_chunks_at_any_offset(spark, vocabulary):
    rng = random.Random(1)
    passage = make_random_text(rng, 3000)
    docs = make_documents_df(
        spark,
        [
            passage,
            make_random_text(rng, 7) + passage,
            make_random_text(rng, 500) + passage + "!",
            make_random_text(rng, 3000),
        ],
    )
    chunks = collect_by_doc_id(
        bpe.find_repeated_chunks(docs, vocabulary, bpe.Chunking()), "chunks"
    )
    assert chunks.keys() == {0, 1, 2}
    assert all(
        sum(chunk.stop - chunk.start for chunk in doc_chunks) > 0.8 * len(passage)
        for doc_chunks in chunks.values()
    )


def test_rejects_position_dependent_tokenizer(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="depending on its neighbours"):
        Vocabulary(spark, "prefixing.json", str(tmp_path))


def test_token_digests_query_matches_reference_tokenizer(spark, data_dir):
    tokenizer = load_reference_tokenizer(queries.TOKENIZER_FILE)
    expected = {}
    for doc_id, text in read_input_texts(data_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[doc_id] = len(ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )
    assert (
        collect_by_doc_id(
            queries.token_digests(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
