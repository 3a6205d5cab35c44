"""Helpers for building small corpus tables. All text in these tests is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from kerbline.llm.tables import CORPUS_TABLES
from kerbline.schemas import ddl
from kerbline.statements import build_statement
from tests.support import assert_same_rows

# Column names that the operators use internally.
CLASHING_NAMES = (
    "bands block bytes cell chunk component copies count cut digest document first host kept key level node path "
    "payload point rank row score shard size slot spans stack text_hash text_id tokens vector weight _salt _slab"
).split()


def prose(seed, words):
    """Generate text with the given number of random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiounstrhlé", k=rng.randint(2, 8))) for _ in range(words)
    )


def replace_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(spark, name, rows):
    """Create a corpus DataFrame from tuples, padding missing trailing columns with nulls."""
    schema = CORPUS_TABLES[name]
    return spark.createDataFrame(
        [(*row, *[None] * (len(schema) - len(row))) for row in rows], ddl(schema)
    )


def stored(spark, folder, name, rows):
    """Write a corpus table and read it back, adding columns that clash with the operators' internal names."""
    table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return with_clashing_columns(spark.read.parquet(f"{folder}/{name}.parquet"))


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*",
        *(f"'own' AS {name}" for name in CLASHING_NAMES if name not in rows.columns),
    )


def min_per_component(values, edges):
    """Return, for each index, the minimum non-null value in its connected component."""
    components = {i: {i} for i in range(len(values))}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    non_null_values = [
        [values[j] for j in components[i] if values[j] is not None]
        for i in range(len(values))
    ]
    return [min(component_values, default=None) for component_values in non_null_values]


def assert_matches_statement(result_df, data_dir, name):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in CORPUS_TABLES:
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        actual = result_df.toArrow()
        expected = pa.table(connection.sql(build_statement(name)))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
