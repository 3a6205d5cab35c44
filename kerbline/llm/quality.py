"""Text quality classification with a byte-level CNN, trained on a sample and applied to every text.

The model has about 4,000 weights and is serialized in the task closure. Scoring needs no shuffle.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm import byte_cnn
from kerbline.llm.byte_cnn import Weights, predict_proba
from kerbline.llm.texts import (
    BATCH_BYTES,
    TEXT_BYTES,
    limit_arrow_batch_bytes,
    slice_by_bytes,
)
from kerbline.operators.materialize import materialize

log = logging.getLogger(__name__)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6_000,
    sample_bytes: int = 32 * 2**20,
    steps: int = 1_000,
    seed: int = 0,
) -> Weights:
    """Train a model to predict `labels` (doc_id, quality) using only the `text` of the matching `documents`.

    Training uses a random sample of untruncated texts, capped at `sample_rows` ids and `sample_bytes` bytes.
    Null ids and labels other than 0 and 1 are ignored, and conflicting labels for an id are averaged.
    With no labelled texts, the model scores every text 0.5. Training is deterministic.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(sample_rows)
    )
    texts = documents.selectExpr("doc_id", f"{TEXT_BYTES} AS text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        texts.filter(F.length("text") <= sample_bytes).select(
            "text", "label", F.xxhash64("*").alias("lot")
        )
    ).rows
    cumulative_bytes = examples.select(
        "lot", F.sum(F.length("text")).over(Window.orderBy("lot")).alias("filled")
    )
    within_budget = F.broadcast(
        cumulative_bytes.filter(F.col("filled") <= sample_bytes)
    )
    sample = examples.join(within_budget, "lot", "left_semi").toArrow().sort_by("lot")
    log.info("Fitting the quality classifier to %d labelled texts", sample.num_rows)
    return byte_cnn.train(
        sample["text"].to_pylist(), sample["label"].to_numpy(), steps, seed
    )


def with_quality_score(
    documents: DataFrame, model: Weights, output: str = "score"
) -> DataFrame:
    """Add the probability that the full `text` has quality 1, replacing any existing `output` column.

    Every row gets a score between 0 and 1; a null text is scored as an empty string.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = [
            predict_proba(model, chunk.to_pylist())
            for chunk in slice_by_bytes(texts, BATCH_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    # Mark the UDF nondeterministic, or Spark would inline it into any filter on its result and evaluate it twice.
    return limit_arrow_batch_bytes(documents).withColumn(
        output, predict_quality.asNondeterministic()(F.expr(TEXT_BYTES))
    )
