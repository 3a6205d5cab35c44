import os
from functools import partial

import pytest
import tiktoken

from kerbline.llm import bpe, recipe
from kerbline.llm.texts import BATCH_BYTES_SETTING
from tests.llm.support import stored
from tests.support import settings


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes a corpus table to `tmp_path` and reads it back with clashing columns added."""
    return partial(stored, spark, tmp_path)


@pytest.fixture
def any_scale(spark, either_scale):
    """Extend `either_scale`: the large case also disables partition coalescing and sends Python small batches."""
    large_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BATCH_BYTES_SETTING: "4096",
    }
    with settings(spark, large_settings if either_scale == "large" else {}):
        yield either_scale


@pytest.fixture(scope="session")
def vocabulary():
    return recipe.load_vocabulary(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def public_encoder(vocabulary):
    return tiktoken.Encoding(
        "ranks",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
