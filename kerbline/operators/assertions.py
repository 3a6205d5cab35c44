"""Declarative not-null and uniqueness checks, evaluated into a single report."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql, struct
from kerbline.operators.columns import union_all


class Assertion(NamedTuple):
    """A data quality check on one column of a named relation."""

    relation: str
    column: str
    test: Literal["not_null", "unique"]


def build_assertion_report(
    relations: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> DataFrame:
    """Return one row per assertion with its `failures` count and `passed` flag. Failed checks do not raise.

    'not_null' counts the rows with a null; all such checks on a relation share a single scan. 'unique'
    counts the non-null values that occur more than once.
    """
    if unknown_tests := {assertion.test for assertion in assertions} - {
        "not_null",
        "unique",
    }:
        raise ValueError(f"unknown kinds of test: {sorted(unknown_tests)}")
    return union_all(_evaluate_assertions(relations, assertions)).selectExpr(
        "*", "failures = 0 AS passed"
    )


def _evaluate_assertions(
    relations: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> Iterator[DataFrame]:
    null_checks = [
        assertion for assertion in assertions if assertion.test == "not_null"
    ]
    for name in dict.fromkeys(assertion.relation for assertion in null_checks):
        structs = (
            _result_struct(check, f"count_if({check.column} IS NULL)")
            for check in null_checks
            if check.relation == name
        )
        yield relations[name].selectExpr(f"inline(array({', '.join(structs)}))")
    for check in assertions:
        if check.test == "unique":
            counts_df = (
                relations[check.relation]
                .filter(f"{check.column} IS NOT NULL")
                .groupBy(check.column)
                .count()
            )
            yield counts_df.selectExpr(
                f"inline(array({_result_struct(check, 'count_if(count > 1)')}))"
            )


def _result_struct(assertion: Assertion, failures_expr: Sql) -> Sql:
    relation, column, test = (f"'{name}'" for name in assertion)
    return struct(
        relation=relation, column_name=column, test=test, failures=failures_expr
    )
