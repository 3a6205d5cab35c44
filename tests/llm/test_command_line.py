"""Test running the corpus queries from the CLI."""

from kerbline import cli
from kerbline.catalog import discover_queries
from kerbline.llm import queries
from tests.support import assert_same_rows


def test_cli_passes_options_as_query_parameters(spark, corpus, tmp_path):
    corpus("pages", [(1, "http://a/", "<p>"), (2, "http://b/", "<p>")])
    options = ["--target", f"{tmp_path}/archives", "--output", f"{tmp_path}/report"]
    assert (
        cli.main(["archived_pages", str(tmp_path), *options], discover_queries(queries))
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report").select("page_id", "refers_to"),
        [(1, 2), (2, None)],
    )
    assert list(tmp_path.glob("archives/indexed/*.warc.gz"))
