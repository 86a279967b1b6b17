"""Check the saved text classifier against a dense logistic regression on synthetic texts."""

import math
from collections import Counter

import numpy as np
import pytest

from tablewright.cli.main import main
from tablewright.sources.parquet import read_parquet, read_table
from tablewright.text.scoring import fit_text_scorer
from tests.support import rows

DOCUMENT_SCHEMA = "id bigint, label int, text string"
LEXICON = [("the", "the", True), ("ships", "ship", False)]
TRAINING_DATA = [
    (0, "the ships sail the sea"),
    (0, "sea sea salt ship"),
    (0, "salt wind"),
    (1, "goats climb the hill"),
    (1, "hill wind grass grass"),
]


@pytest.fixture
def lexicon(frame):
    return frame("form string, lemma string, is_stop boolean", LEXICON)


def reference_scores(texts):
    def count_terms(text):
        return Counter(
            w.replace("ships", "ship") for w in (text or "").split() if w != "the"
        )

    doc_freq = Counter(term for _, text in TRAINING_DATA for term in count_terms(text))
    terms = sorted(doc_freq)
    idf = np.array(
        [math.log((1 + len(TRAINING_DATA)) / (1 + doc_freq[t])) + 1 for t in terms]
    )

    def vectorise(text):
        tfidf = idf * [count_terms(text)[term] for term in terms]
        return np.append(tfidf / (np.linalg.norm(tfidf) or 1), 1)

    x = np.array([vectorise(text) for _, text in TRAINING_DATA])
    y = [label for label, _ in TRAINING_DATA]
    coefs = np.zeros(x.shape[1])
    for _ in range(2000):
        coefs -= 0.2 * (
            x.T @ (1 / (1 + np.exp(-x @ coefs)) - y) + np.append(coefs[:-1], 0)
        )
    for row in map(vectorise, texts):
        n_known_terms = np.count_nonzero(row[:-1])
        top_term = terms[np.abs(row * coefs)[:-1].argmax()]
        probability = pytest.approx(1 / (1 + math.exp(-row @ coefs)), abs=1e-3)
        yield probability, n_known_terms, top_term if n_known_terms else None


def test_scores_match_dense_logistic_regression(frame, lexicon, either_plan):
    training = [
        *((n, *row) for n, row in enumerate(TRAINING_DATA)),
        (8, None, "sea"),
        (9, 1, None),
    ]
    scorer = fit_text_scorer(frame(DOCUMENT_SCHEMA, training), lexicon, "a-z")
    texts = [
        "ships at sea sea",
        "grass " * 5000 + "wind",
        "unheard of",
        "the",
        "",
        None,
    ]
    scored_rows = rows(scorer.score(frame("id int, text string", enumerate(texts))))
    assert [row[1:] for row in scored_rows] == list(reference_scores(texts))


@pytest.mark.parametrize("training, expected", [([], None), ([(1, 0, "sea")], 0.0)])
def test_predict_with_fewer_than_two_classes(frame, lexicon, training, expected):
    scorer = fit_text_scorer(frame(DOCUMENT_SCHEMA, training), lexicon, "a-z")
    assert rows(scorer.predict(frame("text string", [("sea",)]))) == [("sea", expected)]


def test_rejects_non_binary_labels(frame, lexicon):
    with pytest.raises(ValueError, match="0 or 1"):
        fit_text_scorer(frame(DOCUMENT_SCHEMA, [(1, 2, "sea")]), lexicon, "a-z")


def test_cli_saves_model_and_scores_new_table(spark, frame, tmp_path):
    for label in (0, 1):
        texts = [(text,) for text_label, text in TRAINING_DATA if text_label == label]
        frame("text string", texts).write.parquet(f"{tmp_path}/{label}")
    new_rows = [(None, None), *[(1, "grass hill")] * 2, (1, "salt sea")]
    frame("id int, text string", new_rows).write.parquet(f"{tmp_path}/new")
    corpus_paths = [f"{tmp_path}/0", f"{tmp_path}/1"]
    assert (
        main(["train-text-scorer", *corpus_paths, str(tmp_path), "--letters", "a-z"])
        == 0
    )
    assert (
        main(
            [
                "score",
                f"{tmp_path}/new",
                f"{tmp_path}/model",
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    scored_rows = rows(read_parquet(spark, f"{tmp_path}/out"))
    assert [row[:2] for row in scored_rows] == new_rows
    assert [row[2] > 0.5 for row in scored_rows] == [False, True, True, False]
