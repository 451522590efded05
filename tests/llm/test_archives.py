import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from nextclick.llm.archive_reader import read_index, read_records, resolve_revisits
from nextclick.llm.archive_writer import write_archives
from nextclick.llm.zip_directory import read_members
from tests.llm.corpora import to_sorted_tuples, generate_text

# Synthetic pages, some of which embed WARC headers or ZIP signatures.
PAGES = [
    (1, "https://www.example.com/a b\r\nWARC-Type: forged", "é" * 500),
    (7, "https://example.com/é", "é" * 500),
    (None, None, "é" * 500),
    (2, "https://example.com/2", "x" * 999),
    (3, "https://example.com/3", "x" * 999),
    (4, "https://example.com/4", None),
    (5, "", ""),
    (
        6,
        "https://example.com/6",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06\x00",
    ),
    (8, "https://example.com/8", generate_text(1, 400_000)),
    (9, "https://example.com/9", "y" * 2000),
    (9, "https://example.com/9", "y" * 2000),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS digest", "2 AS original", "3 AS payload")


def build_zip(members, comment=b"", deflated=()):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def make_third_party_members(offset=5):
    """Build an uncompressed WARC with a corrupt first record, and a gzipped index with int offsets."""
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x\r\n"
        b"Content-Length: 2\r\n\r\nhi"
    )
    entries = [("urn:bad", 0, 5), ("urn:x", offset, len(record))]
    lines = [
        "key 2020 "
        + json.dumps(
            {"url": url, "filename": "a.warc", "offset": start, "length": length}
        )
        for url, start, length in entries
    ]
    index = b"".join(
        gzip.compress(f"{line}\n".encode()) for line in ["!meta 0 {}", *lines]
    )
    return {"archive/a.warc": b"junk!" + record, "indexes/index.cdx.gz": index}


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 20])
def test_locates_members_in_zip_and_zip64_files(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {"a": b"1" * 50, "dir/é": b"", "c": b"PK\x01\x02" * 9}
    content = build_zip(members, comment=b"PK\x05\x06" + b"\0" * 30)
    actual = read_members(pa.BufferReader(content))
    assert {
        member.name: content[member.start : member.start + member.length]
        for member in actual
    } == members
    assert (b"PK\x06\x06" in content) == (zip64_from == 20)


@pytest.mark.parametrize(
    "content", [b"", b"no archive" * 9, build_zip({"a": b"1"})[:-3]]
)
def test_rejects_file_without_central_directory(content):
    with pytest.raises(ValueError, match="no ZIP directory"):
        list(read_members(pa.BufferReader(content)))


def test_round_trip_preserves_pages(spark, tmp_path, as_if_large):
    archive_dir = tmp_path / "crawl [é] 1"
    written = write_archives(pages(spark, PAGES), str(archive_dir))
    assert sum(row.n_records for row in written.collect()) == len(PAGES)
    records = read_records(read_index(spark, str(archive_dir)))
    rows = resolve_revisits(records, "page_id", "payload").collect()
    payloads = [(row.page_id, bytes(row.original.payload).decode()) for row in rows]
    assert to_sorted_tuples(payloads) == to_sorted_tuples(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    revisits = [row for row in rows if row.record_type != "response"]
    assert {
        (row.page_id, row.original.page_id, len(row.payload)) for row in revisits
    } == {
        (1, 7, 0),
        (None, 7, 0),
    }

    for path in archive_dir.iterdir():
        with zipfile.ZipFile(path) as archive:
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), str(archive_dir))


def test_reads_only_selected_records_from_third_party_archive(spark, tmp_path):
    (tmp_path / "x.zip").write_bytes(
        build_zip(make_third_party_members(), deflated=["indexes/index.cdx.gz"])
    )
    index = read_index(spark, str(tmp_path))
    (row,) = read_records(index.filter("url = 'urn:x'")).collect()
    assert (row.record_type, row.url, row.page_id) == ("resource", "urn:x", None)
    assert row.payload == b"hi"
    with pytest.raises(Exception, match=r"x\.zip: there is no WARC record"):
        read_records(index).collect()


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            build_zip(make_third_party_members(), deflated=["archive/a.warc"]),
            "can't be read in ranges",
        ),
        (build_zip({"archive/a.warc": b""}), "no CDXJ index"),
        (build_zip(make_third_party_members(offset=6)), "points to no WARC data"),
    ],
    ids=["deflated", "unindexed", "outside"],
)
def test_invalid_archive_raises_instead_of_dropping_records(
    spark, tmp_path, content, complaint
):
    (tmp_path / "x.wacz").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        read_index(spark, str(tmp_path))


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_records(read_index(spark, str(tmp_path))).isEmpty()
