"""Test the quality classifier's held-out accuracy, gradients and score invariance."""

import zlib

import numpy as np
import pytest

from kerbline.llm import byte_cnn, quality, queries
from tests.llm.support import prose
from tests.support import assert_same_rows, read_rows, to_tuples


def junk(seed, words):
    """Generate synthetic, deliberately low-quality text for tests."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labelled_documents(count):
    texts = [(prose if i % 3 else junk)(i, 5 + i % 60) for i in range(count)]
    return list(enumerate(texts)), [(i, int(i % 3 > 0)) for i in range(count)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model():
    documents, labels = make_labelled_documents(90)
    return byte_cnn.train(
        [text.encode() for _, text in documents],
        np.array(labels)[:, 1],
        steps=100,
        seed=0,
    )


def test_held_out_recall_meets_minimum_for_both_classes(spark, data_dir):
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_rows(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    for label, min_recall in ((0, 0.85), (1, 0.95)):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    documents, labels = make_labelled_documents(80)
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    results = []
    for name, doc_rows, label_rows in (
        ("plain", documents, labels),
        ("flipped", documents[::-1], flipped_labels),
    ):
        spark.createDataFrame(doc_rows, "doc_id long, text string").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(
            sorted(to_tuples(queries.quality_scores(spark, f"{tmp_path}/{name}")))
        )
    assert results[0] == results[1]


def test_gradients_match_finite_differences(model):
    weights = {name: values.astype(np.float64) * 0.5 for name, values in model.items()}
    texts = [prose(1, 5).encode(), junk(2, 4).encode()]
    labels = np.array([0.0, 1.0])
    gradients = byte_cnn.compute_gradients(weights, byte_cnn.Chunks(texts)[:], labels)

    def compute_loss(name, step):
        probabilities = byte_cnn.predict_proba(
            weights | {name: weights[name] + step}, texts
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, grad in gradients.items():
        step = np.random.default_rng(0).normal(size=grad.shape) * 1e-7
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize("size", [67, 68, 131, 132, 250])
def test_chunks_cover_every_convolution_window(size):
    starts = {
        int(start)
        for chunk in byte_cnn.Chunks([bytes(range(size))])[:]
        for start in chunk[: byte_cnn.STRIDE]
    }
    assert starts == set(range(size - byte_cnn.FILTER_WIDTH + 1))


def test_score_depends_only_on_full_text(corpus, model, any_scale):
    clean_text = prose(1, 800_000)
    noisy_text = f"{prose(2, 3000)} {junk(3, 30_000)}"
    docs_df = corpus(
        "documents",
        [
            (1, clean_text),
            (2, noisy_text),
            (3, None),
            (4, ""),
            *[(None, "x", "en", "s")] * 2,
        ],
    )
    scored_df = quality.with_quality_score(docs_df, model)
    assert scored_df.columns == docs_df.columns
    texts = [
        (1, clean_text),
        (2, noisy_text),
        (3, ""),
        (4, ""),
        (None, "x"),
        (None, "x"),
    ]
    expected = [
        (doc_id, float(byte_cnn.predict_proba(model, [text.encode()])[0]))
        for doc_id, text in texts
    ]
    assert_same_rows(scored_df.select("doc_id", "score"), expected, tolerance=1e-5)
    assert expected[0][1] > 0.9 and expected[1][1] < 0.1


def test_training_sample_respects_limits_and_ignores_invalid_labels(
    corpus, monkeypatch
):
    monkeypatch.setattr(
        byte_cnn,
        "train",
        lambda texts, labels, *_: dict(zip(texts, labels, strict=True)),
    )
    docs_df = corpus(
        "documents", [(None, "no id"), *((i, f"text {i:03}") for i in range(100))]
    )
    labels_df = corpus(
        "labels",
        [
            (None, 1),
            (0, None),
            (1, 7),
            (2, 0),
            (500, 1),
            *((i, 1) for i in range(2, 100)),
        ],
    )
    sample = quality.fit_quality_model(docs_df, labels_df)
    assert (len(sample), sample[b"text 002"]) == (98, 0.5)
    assert (
        19 <= len(quality.fit_quality_model(docs_df, labels_df, sample_rows=20)) <= 20
    )
    assert len(quality.fit_quality_model(docs_df, labels_df, sample_bytes=85)) == 10


def test_handles_empty_labels_or_documents(spark, corpus, tmp_path):
    docs_df = corpus("documents", [(None, "text")])
    labels_df = corpus("labels", [])
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), [(None, False, 0.5, 1)]
    )
    assert_same_rows(
        quality.with_quality_score(
            docs_df.limit(0), quality.fit_quality_model(docs_df.limit(0), labels_df)
        ),
        [],
    )
