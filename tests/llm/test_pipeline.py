"""End-to-end test that every pipeline stage affects the final output."""

import random

import numpy as np

import corpus_pipeline
from barsmith.sources.tables import table_path
from tests.llm.made_up_texts import make_documents_df, make_random_text


def test_pipeline_applies_every_stage(spark, vocabulary, tmp_path):
    rng = random.Random(0)
    footer = make_random_text(rng, 12)
    bodies = {doc_id: make_random_text(rng, 80) for doc_id in range(120)}
    texts = {
        doc_id: f"{body}\n{footer}{doc_id % 10}" for doc_id, body in bodies.items()
    }
    texts |= {200 + n: f"{n} + {n * n}" for n in range(20)}
    texts |= {300 + n: bodies[n] for n in range(1, 21)}
    texts |= {400 + n: bodies[n].encode().upper().decode() for n in range(1, 21)}
    make_documents_df(spark, texts).write.parquet(
        table_path(str(tmp_path), "documents")
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 40 < len(rows) < 80 and {row.doc_id for row in rows} <= bodies.keys()
    for row in rows:
        token_ids = np.frombuffer(
            vocabulary.encode(bodies[row.doc_id] if row.doc_id else texts[0]), "<u4"
        ).tolist()
        assert (row.n_tokens, row.ids, row.decoded) == (
            len(token_ids),
            token_ids,
            vocabulary.decode(token_ids),
        )
