"""Parse and validate the landed pages of the traffic count feed.

A *pull* is one download: the pages sharing a `pull_id` and `year`. It runs from page 1 to the first page
that is empty or marked as the last, and is complete only if no page in that range is missing or invalid.
Pages are not processed sequentially. Each is validated independently and the stop page is the lowest
page number with a stop reason, so a pull of any size is distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import coercion
from kerbline.operators.columns import with_computed
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import Materialized
from kerbline.schemas import FEED_RECORD
from kerbline.sources.tables import repartition_small_input

PULL_KEY = ("pull_id", "year")
PAGE_KEY = (*PULL_KEY, "page")

# Read every field as a string, so one malformed value does not invalidate the whole page.
_RECORD_TYPE = f"struct<{', '.join(f'{field}: string' for field in FEED_RECORD)}>"


def with_content(pages: DataFrame, record_type: str = _RECORD_TYPE) -> DataFrame:
    """Parse the body into `content`; null unless the status is 200 and the body is exactly one JSON object."""
    # Spark ignores trailing text after a JSON value. To detect it, parse the body in an array between
    # two sentinels. They contain the body's own hash, so the body cannot spoof them.
    with_hash = with_computed(pages, _seal="string(xxhash64(body))")
    sentinel = """'{"last_page":"', _seal, '"}'"""
    wrapped = F.expr(
        f"""IF(status = 200, concat('{{"items":[', {sentinel}, ',', body, ',', {sentinel}, ']}}'), NULL)"""
    )
    page_type = (
        f"struct<data: array<{record_type}>, last_page: string, total_pages: string>"
    )
    options = {
        "columnNameOfCorruptRecord": "corrupt",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    parsed = with_hash.withColumn(
        "_parsed",
        F.from_json(wrapped, f"items array<{page_type}>, corrupt string", options),
    )
    sentinels_match = "size(_parsed.items) = 3 AND _parsed.items[0].last_page = _seal AND _parsed.items[2].last_page = _seal"
    content = (
        f"IF(_parsed.corrupt IS NULL AND {sentinels_match}, _parsed.items[1], NULL)"
    )
    return with_computed(parsed, content=content).drop("_parsed", "_seal")


def with_stop_reason(pages: DataFrame) -> DataFrame:
    """Add each page's record count (`entries`) and `stop_reason`, which is null if pagination continues."""
    page_count_exprs = (
        f"nullif({coercion.to_double(f'content.{name}')}, 0D)"
        for name in ("last_page", "total_pages")
    )
    stop_reason = f"""CASE
        WHEN status != 200 THEN 'http_error'
        WHEN content IS NULL THEN 'bad_body'
        WHEN entries = 0 THEN 'empty_page'
        WHEN page >= coalesce({", ".join(page_count_exprs)}) THEN 'last_page'
    END"""
    return (
        with_content(pages, record_type="struct<year: string>")
        .selectExpr("*", "coalesce(array_size(content.data), 0) AS entries")
        .selectExpr("*", f"{stop_reason} AS stop_reason")
        .drop("content")
    )


def pull_stops(page_statuses: DataFrame) -> DataFrame:
    """Return each pull's `stop_page`, `stop_reason` and `complete` flag. Duplicate pages are allowed.

    Each received page marks page 1 and the next page as expected. The lowest expected page that was
    not received is the first gap.
    """
    expected_pages = page_statuses.selectExpr(
        *PULL_KEY,
        """stack(3, bigint(page), true, stop_reason,
                    page + 1L, false, NULL,
                    1L, false, NULL) AS (page, arrived, stop_reason)""",
    )
    stop_reasons = expected_pages.groupBy(*PAGE_KEY).agg(
        F.expr("IF(bool_or(arrived), max(stop_reason), 'missing_page') AS stop_reason")
    )
    return (
        stop_reasons.filter("page >= 1 AND stop_reason IS NOT NULL")
        .groupBy(*PULL_KEY)
        .agg(
            F.expr("int(min(page)) AS stop_page"),
            F.expr("min_by(stop_reason, page) AS stop_reason"),
        )
        .selectExpr("*", "stop_reason IN ('empty_page', 'last_page') AS complete")
    )


def pull_records(pages: DataFrame, stops: Materialized) -> DataFrame:
    """Explode the complete pulls in `stops` into `PAGE_KEY`, a 1-based `record_no` and a `record` of strings.

    Pages are deduplicated, and pages after the stop page are skipped.
    """
    valid_pages = join_lookup(
        pages, stops, PULL_KEY, "left_semi", "complete AND page BETWEEN 1 AND stop_page"
    )
    deduplicated = repartition_small_input(
        valid_pages.select(*PAGE_KEY, "status", "body").dropDuplicates(PAGE_KEY)
    )
    records = with_content(deduplicated).selectExpr(
        *PAGE_KEY, "posexplode(content.data) AS (position, record)"
    )
    return records.selectExpr(*PAGE_KEY, "position + 1 AS record_no", "record")
