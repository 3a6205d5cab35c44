"""Host and path allowlists and blocklists, applied with a sort-merge range join in pure Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that start with a prefix
form an interval. URLs and the rules' interval endpoints are sorted together, and a sweep line tracks the stack
of open nested rules. A first sweep over hosts finds the listed hosts that match each URL, and a second
over paths finds the longest matching rule for each host. Nothing is broadcast, so the lists can be any size,
and the sort spreads the URLs of a hot host across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql
from kerbline.llm.running import with_running_aggregates
from kerbline.operators.columns import with_computed
from kerbline.operators.materialize import materialize

VERDICTS = ("allow", "block")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BITS = 64


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule` and its `verdict` for each row of pages (page_id, url).

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. Duplicate rows are
    preserved, and other columns are ignored.

    A rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest rule wins; ties go to the longer host, then to block. `rule` is the winning host and path, or
    null if no rule matches, in which case the verdict is `default`. A null path is treated as empty. Rules with
    no host or with a verdict other than allow or block are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).selectExpr(
        f"{_ascii_lower('host')} AS host",
        "coalesce(path, '') AS path",
        "int(verdict = 'block') AS blocks",
    )
    extract_url_part = (
        "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')".format
    )
    urls = with_computed(
        pages.select("page_id", "url"),
        host=_ascii_lower(extract_url_part(1)),
        path=extract_url_part(2),
    ).drop("url")

    reversed_host = r"concat(array_join(reverse(split(host, r'\.')), '.'), '.')"
    host_matches = _with_prefix_stack(
        urls,
        reversed_host,
        rules.selectExpr(f"{reversed_host} AS prefix", "length(host) AS level"),
    )
    host_matches = materialize(
        host_matches.withColumn("row", F.monotonically_increasing_id())
    ).rows

    # The lowest bit of a path's level encodes its verdict. '?' is a safe separator because no host contains it.
    path_prefixes = rules.selectExpr(
        "concat(host, '?', path) AS prefix", "2 * length(path) + blocks AS level"
    )
    exploded_hosts = host_matches.selectExpr(
        "* EXCEPT (stack)", "explode(stack) AS host_length"
    )
    path_matches = _with_prefix_stack(
        exploded_hosts, "concat(right(host, host_length), '?', path)", path_prefixes
    )
    best_matches = (
        path_matches.withColumn("level", F.array_max("stack"))
        .groupBy("row", *urls.columns)
        .agg(
            F.expr(
                "max(IF(level IS NULL, NULL, struct(host_length + level DIV 2, host_length, level))) AS fit"
            )
        )
    )

    return best_matches.unionByName(
        host_matches.filter("size(stack) = 0"), allowMissingColumns=True
    ).selectExpr(
        *urls.columns,
        "concat(right(host, fit.host_length), left(path, int(fit.level DIV 2))) AS rule",
        f"CASE fit.level % 2 WHEN 0 THEN 'allow' WHEN 1 THEN 'block' ELSE '{default}' END AS verdict",
    )


def _ascii_lower(text: Sql) -> Sql:
    return f"translate({text}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


def _with_prefix_stack(df: DataFrame, key: Sql, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column with the `level` of every `prefix` that the row's key starts with, shortest first.

    Nested prefixes have distinct levels, so the stack is a bitset with one bit per level in use. Both
    endpoints of an interval toggle its bit, so the sweep is a running XOR that can be split across tasks.
    """
    prefixes = materialize(prefixes.distinct(), levels="sort_array(collect_set(level))")
    levels = (
        f"CAST(array({', '.join(map(str, prefixes.metrics['levels']))}) AS array<int>)"
    )
    bitset_columns = [
        f"word_{i}" for i in range(len(prefixes.metrics["levels"]) // _WORD_BITS + 1)
    ]

    # 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key that starts with the prefix.
    endpoints = prefixes.rows.selectExpr(
        "explode(array(binary(prefix), concat(binary(prefix), X'FF'))) AS key",
        f"int(array_position({levels}, level)) - 1 AS bit",
    )
    # Endpoints have a null `tie`, so they sort before data rows with the same key.
    events = df.selectExpr(
        "*", f"binary({key}) AS key", "xxhash64(*) AS tie"
    ).unionByName(endpoints, True)
    toggle_masks = {
        column: f"IF(bit DIV {_WORD_BITS} = {i}, shiftleft(1L, bit), 0L)"
        for i, column in enumerate(bitset_columns)
    }
    with_bitset = with_running_aggregates(
        events, [], ["key", "tie"], "bit_xor", **toggle_masks
    ).filter("tie IS NOT NULL")
    is_open = f"getbit(array({', '.join(bitset_columns)})[i DIV {_WORD_BITS}], i % {_WORD_BITS}) = 1"
    stack = f"IF({' | '.join(bitset_columns)} = 0, array(), filter({levels}, (level, i) -> {is_open}))"
    return with_bitset.selectExpr(*df.columns, f"{stack} AS stack")
