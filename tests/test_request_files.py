"""Tests for listing and reading request files in an inbox directory. All files are synthetic."""

import gzip
import os
import threading
import zlib
from datetime import datetime

import pytest
from py4j.java_gateway import JavaMember

from hireledger.runtime.filesystem import Folder
from hireledger.sources.request_files import read_request_files
from tests.support import sorted_rows, write_files


@pytest.mark.parametrize(
    "read",
    [read_request_files, lambda spark, root: Folder(spark, root).list_files()],
    ids=["requests", "listing"],
)
def test_jvm_call_count_does_not_grow_with_file_count(
    spark, tmp_path, monkeypatch, read
):
    calls, original_call = [], JavaMember.__call__

    def spy_call(member, *args):
        calls.append(threading.current_thread())
        return original_call(member, *args)

    def count_jvm_calls(n_files):
        inbox = write_files(
            tmp_path / str(n_files),
            {f"{n % 3}/{n}.json": b"{}" for n in range(n_files)},
        )
        calls.clear()
        read(spark, inbox)
        return calls.count(threading.current_thread())

    monkeypatch.setattr(JavaMember, "__call__", spy_call)
    assert count_jvm_calls(3) >= count_jvm_calls(300)


def test_files_are_read_once_across_multiple_actions(spark, tmp_path):
    requests_df = read_request_files(
        spark, write_files(tmp_path, {"a.json": b"[1]", "_b.json": b"[2]"})
    )
    before = sorted_rows(requests_df, "file_path", "body")
    write_files(tmp_path, {"a.json": b"[3]", "_b.json": b"[4]"})
    assert (
        sorted_rows(requests_df, "file_path", "body")
        == before
        == [("_b.json", "[2]"), ("a.json", "[1]")]
    )


def test_large_and_small_bodies_are_read_intact_with_correct_paths(spark, tmp_path):
    files = {
        f"{n % 2}/{n % 3}/{n}.json": f"{n},".encode()
        * (3 << 20 if n in (17, 42) else n + 1)
        for n in range(100)
    }
    checksums_df = read_request_files(spark, write_files(tmp_path, files)).selectExpr(
        "file_path", "crc32(binary(body))"
    )
    assert sorted_rows(checksums_df) == sorted(
        (path, zlib.crc32(content)) for path, content in files.items()
    )


def test_reads_special_filenames_and_compressed_files_but_skips_crc_files(
    spark, tmp_path
):
    files = {
        ".in/_a.json": b"[]",
        "b.json.deflate": zlib.compress(b"[]"),
        "c.json.gz": gzip.compress(b"[]"),
        "d [1]+50%/Zoë*.json": b"[]",
    }
    inbox = write_files(tmp_path, {**files, ".gone.json.crc": b"crc"})
    for path in files:
        os.utime(tmp_path / path, ns=(0, 86_400_123_456_789))
    actual = sorted_rows(
        read_request_files(spark, inbox), "file_path", "body", "received_at"
    )
    assert actual == [
        (path, "[]", datetime(1970, 1, 2, microsecond=123_000)) for path in files
    ]


def test_reads_inbox_on_hadoop_only_filesystem(spark, settings, tmp_path):
    inbox = write_files(tmp_path, {"day/a.json": b"[1]", "empty.json": b""})
    settings({"fs.viewfs.mounttable.mounted.link./inbox": f"file://{inbox}"})
    requests_df = read_request_files(spark, "viewfs://mounted/inbox")
    assert sorted_rows(requests_df, "file_path", "body") == [
        ("day/a.json", "[1]"),
        ("empty.json", None),
    ]
