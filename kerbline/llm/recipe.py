"""Production settings shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame

from kerbline.llm import bpe, mixing, quality
from kerbline.llm.byte_cnn import Weights
from kerbline.llm.tables import read_corpus

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIN_QUALITY_SCORE = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def train_quality_model(documents: DataFrame, data_dir: str) -> Weights:
    """Train the quality classifier on `documents` using the labels in `data_dir`, excluding the 20% holdout."""
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(f"NOT {IS_HELD_OUT}"))


def plan_source_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the input word count, weighted by `SOURCE_WEIGHTS`, with at most two epochs per source."""
    return mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        volume=1.5,
        epochs=2,
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
