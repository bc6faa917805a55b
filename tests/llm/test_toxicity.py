"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import math
import random

import pytest

from barsmith.llm import queries
from barsmith.llm.documents import held_out, load_documents, load_labels
from barsmith.llm.toxicity import (
    Lexicon,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from barsmith.sources.tables import create_local_dataframe, table_path
from tests.llm.made_up_texts import (
    collect_by_doc_id,
    make_documents_df,
    make_multi_slice_text,
    read_input_rows,
    make_random_text,
)


@pytest.mark.parametrize(
    "written, folded",
    [
        ("1d10t l0$er 5cum id!ot tr@sh", "idiot loser scum idiot trash"),
        (
            "m\N{CYRILLIC SMALL LETTER O}r\N{GREEK CAPITAL LETTER OMICRON}n ＳＣＵＭ",
            "moron scum",
        ),
        ("id\N{ZERO WIDTH SPACE}iot", "idiot"),
        ("IDIOT!! idiot$$$ @idiot idiot_x", "idiot idiot idiot idiot x"),
        ("in 1455 it cost $50, café", "in 1455 it cost 50 café"),
    ],
)
def test_normalizes_obfuscated_words_and_preserves_numbers(written, folded):
    assert normalize_words(written) == folded.split()


def test_score_depends_on_weights_length_and_exceptions(spark):
    lexicon = Lexicon(
        {"Grob*": 0.5, "grobnik": 2.0, "sour milk": 1.0}, exceptions=("grobnik castle",)
    )
    long_text = make_multi_slice_text(random.Random(0))
    texts = [
        "gr0bnik",
        "grobs and sour, milk",
        "Grobnik Castle",
        "grobnik castle grobnik",
        "agrobnik",
        None,
    ]
    actual = collect_by_doc_id(
        score_toxicity(
            make_documents_df(spark, [*texts, long_text + " sour milk"]), lexicon
        ),
        "score",
        "terms",
    )
    for doc_id, (weight, n_words) in enumerate(
        [(2, 1), (1.5, 4), (0, 2), (2, 3), (0, 1), (0, 0)]
    ):
        assert actual[doc_id][0] == pytest.approx(
            1 - math.exp(-80 * weight / (n_words + 150))
        )
    assert actual[1][1] == ["grob*", "sour milk"]
    assert 0 < actual[6][0] < 0.01 and "sour milk" in actual[6][1]


def test_learned_stem_matches_unseen_word_forms(spark):
    rng = random.Random(1)

    def make_insults():
        return " ".join(f"zqxy{make_random_text(rng, 1)}" for _ in range(3))

    texts = [
        f"the {make_random_text(rng, 60)} {make_insults() if n % 8 == 0 else ''}"
        for n in range(200)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(150)] + [
        (0, 0),
        (None, 1),
        (151, None),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, texts)
    lexicon = learn_lexicon(
        docs_df,
        create_local_dataframe(spark, labels, "doc_id BIGINT, toxic INT"),
        Lexicon({}, ()),
        120,
    )
    scores = collect_by_doc_id(score_toxicity(docs_df, lexicon), "score")
    assert [
        n for n in range(150, 200) if scores[n] >= queries.TOXICITY_THRESHOLD
    ] == list(range(152, 200, 8))


def test_held_out_predictions_meet_min_recall_without_label_leakage(
    spark, larger_data_dir, tmp_path
):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, larger_data_dir),
        "held_out",
        "predicted",
        "score",
    )
    held_out_labels = [
        row
        for row in read_input_rows(larger_data_dir, "labels")
        if predictions[row["doc_id"]][0]
    ]
    for toxic, min_recall in ((0, 0.98), (1, 0.8)):
        is_correct = [
            predictions[row["doc_id"]][1] == toxic
            for row in held_out_labels
            if row["toxic"] == toxic
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0

    labels_df = load_labels(spark, larger_data_dir)
    flipped_df = labels_df.filter(held_out()).replace([0, 1], [1, 0], "toxic")
    labels_df.filter(~held_out()).union(flipped_df).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    load_documents(spark, larger_data_dir).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert (
        collect_by_doc_id(
            queries.toxicity_scores(spark, str(tmp_path)),
            "held_out",
            "predicted",
            "score",
        )
        == predictions
    )
