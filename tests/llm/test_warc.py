"""Tests for WARC archive round trips and file compatibility with other tools."""

import gzip
import zlib
from pathlib import Path

import pytest

from kerbline.llm import queries, warc, warc_files
from tests.llm.support import assert_matches_statement, prose
from tests.support import assert_same_rows, to_tuples

# Synthetic records mimicking a third-party crawler: other record types, an older WARC version, lowercase headers.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  14\r\n\r\n\r\n\r\nWARC/1.0\xff\x00\r\n\r\n",
]


def members(data):
    """Yield the decompressed contents of each gzip member."""
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def create_paths_df(spark, *paths):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    )


def round_trip_archives(spark, archives_df, output_dir):
    warc.normalise_archives(archives_df, str(output_dir))
    return warc.read_records(warc.read_index(spark, str(output_dir)), str(output_dir))


def test_archived_pages_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.archived_pages(spark, data_dir), data_dir, "archived_pages"
    )


def test_round_trip_preserves_edge_case_pages(spark, corpus, tmp_path, any_scale):
    # The first page's URL and payload are crafted to look like parts of a WARC record.
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    long_text = prose(1, 500_000)
    pages = [
        (1, "http://a/ b\r\nWARC-Type: revisit", warc_like_text),
        (2, None, None),
        (3, "", ""),
        (-4, "http://é", long_text),
    ]
    pages += [
        (None, "u", "same"),
        (5, "u", "same"),
        (6, "u", "same"),
        (6, "u", "same"),
        (None, "u", "alone"),
    ]
    archives_df = warc.write_archives(corpus("pages", pages), f"{tmp_path}/whole")
    records_df = round_trip_archives(spark, archives_df, tmp_path / "indexed")
    assert_same_rows(
        records_df.select(
            warc.extract_page_id("record_id"),
            "url",
            "payload",
            "payload_bytes",
            warc.extract_page_id("refers_to"),
        ),
        [
            (
                1,
                "http://a/%20b%0D%0AWARC-Type:%20revisit",
                warc_like_text.encode(),
                len(warc_like_text),
                None,
            ),
            (2, "about:blank", None, 0, 3),
            (3, "about:blank", b"", 0, None),
            (-4, "http://é", long_text.encode(), len(long_text.encode()), None),
            (None, "u", None, 4, 6),
            (5, "u", None, 4, 6),
            *[(6, "u", b"same", 4, None)] * 2,
            (None, "u", b"alone", 5, None),
        ],
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, corpus, tmp_path):
    pages_df = corpus(
        "pages", [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    records_df = round_trip_archives(
        spark,
        warc.write_archives(pages_df, f"{tmp_path}/whole", revisit_from_bytes=3),
        tmp_path / "out",
    )
    assert_same_rows(
        records_df.filter("record_type = 'revisit'").select(
            warc.extract_page_id("record_id")
        ),
        [(3,)],
    )


def test_normalise_writes_one_gzip_member_per_record_with_correct_index(
    spark, corpus, tmp_path
):
    pages_df = corpus(
        "pages",
        [(page_id, f"http://a/{page_id}", prose(page_id, 50)) for page_id in range(30)],
    ).coalesce(1)
    archives_df = warc.write_archives(pages_df, f"{tmp_path}/whole")
    output_dir = f"{tmp_path}/indexed"
    [(source_path,)], [(output_path, record_count)] = to_tuples(archives_df), to_tuples(
        warc.normalise_archives(archives_df, output_dir)
    )
    [stream], compressed = (
        members(Path(source_path).read_bytes()),
        Path(output_path).read_bytes(),
    )
    assert (record_count, b"".join(members(compressed))) == (30, stream)

    index_df = warc.read_index(spark, output_dir)
    byte_ranges = sorted(to_tuples(index_df.select("offset", "length")))
    assert [
        gzip.decompress(compressed[offset : offset + length])
        for offset, length in byte_ranges
    ] == list(members(compressed))
    selected_df = warc.read_records(
        index_df.filter("url IN ('http://a/7', 'http://a/22')"), output_dir
    )
    assert_same_rows(
        selected_df.select("payload"),
        [(prose(page_id, 50).encode(),) for page_id in (7, 22)],
    )


def test_external_archives_with_same_filename_keep_exact_record_bytes(spark, tmp_path):
    source_paths = [tmp_path / subdir / "crawl.warc.gz" for subdir in ("one", "many")]
    contents = [
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)),
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS)),
    ]
    for source_path, content in zip(source_paths, contents, strict=True):
        source_path.parent.mkdir()
        source_path.write_bytes(content)
    records_df = round_trip_archives(
        spark,
        create_paths_df(spark, *source_paths, source_paths[0], None),
        tmp_path / "indexed",
    )
    expected = [("warcinfo", b""), ("resource", b"\r\n\r\nWARC/1.0\xff\x00")]
    assert_same_rows(records_df.select("record_type", "payload"), expected * 2)
    assert [
        list(members(path.read_bytes())) for path in tmp_path.glob("indexed/*.gz")
    ] == [EXTERNAL_WARC_RECORDS] * 2


# Synthetic, deliberately corrupted archives.
@pytest.mark.parametrize(
    "content", [EXTERNAL_WARC_RECORDS[1][:-9], EXTERNAL_WARC_RECORDS[1][:20], b"<html>"]
)
def test_corrupt_archive_raises_and_leaves_index_empty(spark, tmp_path, content):
    source_path = tmp_path / "broken.warc.gz"
    source_path.write_bytes(gzip.compress(EXTERNAL_WARC_RECORDS[0] + content))
    with pytest.raises(Exception, match="while normalising .*broken.warc.gz"):
        warc.normalise_archives(
            create_paths_df(spark, source_path), f"{tmp_path}/indexed"
        )
    assert warc.read_index(spark, f"{tmp_path}/indexed").count() == 0


def test_task_retry_is_idempotent(spark, tmp_path):
    source_path = tmp_path / "crawl.warc.gz"
    output_dir = tmp_path / "indexed"
    source_path.write_bytes(gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)))
    output_dir.mkdir()
    assert (
        len(
            {
                warc_files.normalise_archive(str(source_path), str(output_dir), level=1)
                for _ in range(2)
            }
        )
        == 1
    )
    assert warc.read_index(spark, str(output_dir)).count() == 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(create_paths_df(spark, source_path), str(output_dir))


def test_empty_input_returns_no_rows(spark, corpus, tmp_path):
    corpus("pages", [])
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), [])
