"""Tests for extracts, the landing directory and attachments. All malformed files here are synthetic."""

import hashlib
import json
import os
from unittest import mock

import pytest

from tests.support import to_multiset, extract_lines, make_source_df
from tillhouse.jobs import intake
from tillhouse.schemas import POSTINGS
from tillhouse.sources.attachments import scan_attachments
from tillhouse.sources.extracts import (
    read_accepted_rows,
    validate_files,
    tag_entity_lines,
)
from tillhouse.sources.landing import (
    MANIFEST_FILENAME,
    restore_landing_files,
    list_landing,
    read_lines,
)
from tillhouse.streaming.intake import ingest_new_files


def test_columns_are_mapped_by_per_file_header(spark):
    files = {
        "bsim_plain.txt": [
            "MATNR\tBWKEY\tMENGE",
            ' 1 \t"x\t',
            "",
            "2\ty",
            "MATNR\tBWKEY\tMENGE",
        ],
        "north/BSIM_reordered.csv": ["﻿", "\xa0BWKEY\tMATNR\r", "b  c\t　a\r"],
        "bsim_bad.txt": ["MATNR", "good", "too\tlong"],
        "old_bsim.txt": ["MATNR", "unrelated"],
    }
    accepted_df = read_accepted_rows(
        make_source_df(spark, "extract_lines", extract_lines(files)), POSTINGS
    )
    expected = [
        ("1", '"x', None),
        ("2", "y", None),
        ("MATNR", "BWKEY", "MENGE"),
        ("a", "b  c", None),
    ]
    assert to_multiset(accepted_df, "matnr", "bwkey", "menge") == to_multiset(expected)


def test_validation_reports_first_matching_rejection_reason(spark):
    long_value = "x" * 2001
    cases = [
        (["﻿ ", "\t"], "no_header", 0),
        (["ZZZ\tZZZ", "1\t2\t3"], "repeated_column", 1),
        (["MATNR\tmenge", "1\t2\t3"], "unknown_column", 1),
        (["MATNR", long_value, "1\t"], "long_row", 2),
        (["MATNR", long_value], "long_value", 1),
        (["MATNR", f" {long_value[1:]} "], None, 1),
        (["", "MATNR"], None, 0),
    ]
    files = {f"bsim{i}": lines for i, (lines, _, _) in enumerate(cases)}
    validation_df = validate_files(
        tag_entity_lines(make_source_df(spark, "extract_lines", extract_lines(files)))
    )
    expected = [(name, *case[1:]) for name, case in zip(files, cases)]
    assert to_multiset(
        validation_df, "file_path", "reason", "data_rows"
    ) == to_multiset(expected)


def write_landing_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


@pytest.fixture(params=[intake.take_landed_files, ingest_new_files])
def deliver(request, lake, tmp_path):
    """Return a function that writes landing files and ingests them in batch or streaming mode."""

    def write_and_ingest(files):
        write_landing_files(tmp_path / "landing", files)
        request.param(lake, str(tmp_path / "landing"), [POSTINGS])

    return write_and_ingest


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_line_order_is_preserved_across_parts_and_chunks(spark, tmp_path, piece_bytes):
    texts = [
        "",
        "MATNR\tBWKEY",
        *(f"{number}\t{'é' * (number % 9)}\r" for number in range(400)),
    ]
    lines = extract_lines({"r&d/bsim 1.txt": texts})
    lines[-1]["line_no"] = 1000
    root = str(tmp_path / "delivery=9" / "landing zone")
    restore_landing_files(
        make_source_df(spark, "extract_lines", lines), root, lines_per_part=100
    )
    lines = tag_entity_lines(read_lines(list_landing(spark, root, piece_bytes)))
    assert len(list(tmp_path.rglob("file-*/[0-9]"))) == 5
    assert [row.line_text for row in lines.orderBy("line_no").collect()] == texts
    assert to_multiset(
        validate_files(lines), "file_path", "delivery", "data_rows"
    ) == to_multiset([("r&d/bsim 1.txt", 1, 400)])


def test_restore_preserves_file_paths_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "../../bsim.txt",
        "/bsim.txt",
        "..",
        "",
        ".txt",
        "x/delivery=5/bsim%2F+.txt",
        "b._COPYING_",
        "ệ" * 300,
    ]
    root = tmp_path / "landing"
    restore_landing_files(
        make_source_df(
            spark, "extract_lines", extract_lines(dict.fromkeys(names, ["MATNR"]))
        ),
        str(root),
    )
    assert all(
        (root / "delivery=1") in path.parents
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    assert to_multiset(
        list_landing(spark, str(root)), "file_path", "delivery"
    ) == to_multiset((name, 1) for name in names)


def test_every_landing_file_is_audited_regardless_of_name(lake, deliver):
    files = {
        "bsim_empty": (b"", "no_header"),
        "_north/.hidden/bsim": (b"MATNR\n1", None),
        "bsim.txt._COPYING_": (b"MATNR\n2\n", None),
        "bsim_x.segment-north.txt": (b"MATNR\tBWKEY\n3\tn\n", None),
        "bsim_x.segment-south.txt": (b"BWKEY\tMATNR\ns\t4\n", None),
        "bsim_one_mark": ("\ufeffMATNR\n5\n".encode(), None),
        "bsim_two_marks": ("\ufeff\ufeffMATNR\n6\n".encode(), "unknown_column"),
    }
    deliver({f"delivery=1/{name}": content for name, (content, _) in files.items()})
    audit_df = intake.file_audit(lake).read()
    assert to_multiset(audit_df, "file_path", "reason") == to_multiset(
        (name, reason) for name, (_, reason) in files.items()
    )
    assert to_multiset(lake.staging(POSTINGS).read(), "matnr") == to_multiset("12345")


def test_multipart_file_is_ingested_once_after_all_parts_arrive(lake, deliver):
    manifest = json.dumps({"file_path": "bsim.txt", "parts": 2}).encode()
    deliver(
        {
            f"delivery=1/big/{MANIFEST_FILENAME}": manifest,
            "delivery=1/big/0": b"MATNR\n1\n",
        }
    )
    assert intake.file_audit(lake).read().isEmpty()
    deliver({"delivery=1/big/1": b"2\n3\n"})
    with mock.patch.object(intake, "read_lines", wraps=read_lines) as read_lines_spy:
        deliver({})
    assert all(call.args[0].isEmpty() for call in read_lines_spy.call_args_list)
    assert to_multiset(lake.staging(POSTINGS).read(), "matnr") == to_multiset("123")


def test_file_outside_delivery_directory_is_reingested_when_modified(
    lake, deliver, tmp_path
):
    write_landing_files(tmp_path / "landing", {"north/bsim.txt": b"MATNR\n1\n"})
    os.utime(tmp_path / "landing/north/bsim.txt", (1_700_000_000, 1_700_000_000))
    deliver({})
    deliver({"north/bsim.txt": b"MATNR\n2\n"})
    assert [
        row.matnr for row in lake.staging(POSTINGS).read().orderBy("delivery").collect()
    ] == ["1", "2"]


def test_attachments_of_any_size_yield_one_metadata_row_and_all_chunks(spark, tmp_path):
    matching_files = {
        "a.TXT": b"\xef\xbb\xbfa\r\n\x00",
        ".txt": b"0123456789",
        "large ü.txt": bytes(range(25)),
        "_.txt": b"",
    }
    write_landing_files(
        tmp_path / "delivery=2",
        {**matching_files, "other.csv": b"no", "deeper/file.txt": b"no"},
    )
    attachments = scan_attachments(spark, str(tmp_path), "*.txt", piece_bytes=10)
    expected = [
        (name, 2, len(content), hashlib.sha256(content).hexdigest())
        for name, content in matching_files.items()
    ]
    assert to_multiset(attachments.files) == to_multiset(expected)
    chunks = attachments.pieces.orderBy("piece").collect()
    assert {
        name: b"".join(row.content for row in chunks if row.file_name == name)
        for name in matching_files
    } == matching_files
    assert len(chunks) == 6
