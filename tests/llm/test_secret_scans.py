import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import plan_of, recorded_actions
from tillhouse.llm import queries
from tillhouse.llm.secret_scans import (
    BASE_RULES,
    SecretRule,
    redact,
    scan_secrets,
    update_ledger,
)

# All credentials in this file are synthetic test data.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE1" * 2
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "Secret",
    *"'\"=: \n😀é",
    "AKIA",
    "x/y+z",
    HEX,
    ACCESS,
    "ab",
]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def expected_secrets(text):
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def expected_redaction(text):
    secret_positions = {
        i for _, start, end in expected_secrets(text) for i in range(start, end)
    }
    return text and re.sub(
        "§+",
        "§",
        "".join("§" if i in secret_positions else char for i, char in enumerate(text)),
    )


def test_findings_and_redactions_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        HEX,
        HEX,
        f"token=secret: {'q' * 20}",
        "".join(rng.choices(TEXT_FRAGMENTS, k=200_000)),
    ]
    docs = documents(spark, texts).withColumns(
        {"secrets": F.lit(0), "blob": F.lit("mine"), "rules": F.lit(None)}
    )
    actual = collect_by_id(redact(scan_secrets(docs, str(tmp_path)), "§"))
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, actual[doc_id].secrets)) == expected_secrets(text)
        assert (actual[doc_id].text, actual[doc_id].blob) == (
            expected_redaction(text),
            "mine",
        )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def run_scan(file_versions, rules):
        existing_files = set(tmp_path.glob("*.parquet"))
        scanned_df = scan_secrets(
            spark.createDataFrame(file_versions, "path string, text string"),
            str(tmp_path),
            rules,
        )
        new_entries_by_file = (
            pq.read_table(file)["rules"].to_pylist()
            for file in set(tmp_path.glob("*.parquet")) - existing_files
        )
        kinds = sorted(
            (row.path or "", [secret.kind for secret in row.secrets])
            for row in scanned_df.collect()
        )
        return (
            sum(
                len(scanned_rules)
                for entries in new_entries_by_file
                for scanned_rules in entries
            ),
            kinds,
        )

    history = [("a", HEX), ("a", "pin 1234"), ("b", HEX), (None, HEX)]
    expected_kinds = [("", ["hex"]), ("a", []), ("a", ["hex"]), ("b", ["hex"])]
    assert run_scan([], BASE_RULES) == (0, [])
    assert run_scan(history, BASE_RULES) == (6, expected_kinds)
    assert run_scan(history, BASE_RULES) == (0, expected_kinds)
    assert run_scan([("c", HEX), ("c", ACCESS)], BASE_RULES) == (
        3,
        [("c", ["access"]), ("c", ["hex"])],
    )
    updated_rules = [
        *BASE_RULES[:2],
        SecretRule("hex", "[0-9a-f]{32,}"),
        SecretRule("pin", r"pin \d+"),
    ]
    assert run_scan(history, updated_rules) == (
        4,
        [("", []), ("a", []), ("a", ["pin"]), ("b", [])],
    )


@pytest.mark.parametrize("broadcast_blobs", [1, 2])
def test_small_updates_use_broadcast_join_to_filter_before_shuffle(
    spark, configure, tmp_path, broadcast_blobs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    update_ledger(documents(spark, [HEX, "plain"]), str(tmp_path))
    updated_docs = documents(spark, [HEX, "plain", ACCESS, ACCESS, None])
    with recorded_actions(spark) as actions:
        update_ledger(updated_docs, str(tmp_path), broadcast_blobs=broadcast_blobs)
    assert ("BroadcastHashJoin" in plan_of(actions[-1])) == (broadcast_blobs == 2)
    assert sorted(map(len, pq.read_table(tmp_path)["findings"].to_pylist())) == [
        0,
        0,
        1,
        1,
    ]


def test_detects_private_keys_web_tokens_and_url_passwords(spark, tmp_path):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        f"bearer eyJ{'Q' * 10}.eyJ{'R' * 10}.{'S' * 20}",
        "db://reader:made-up-word@db.example.com",
    ]
    actual = collect_by_id(scan_secrets(documents(spark, texts), str(tmp_path)))
    assert [actual[doc_id].secrets[0].kind for doc_id in range(3)] == [
        "private_key",
        "web_token",
        "url_password",
    ]


def test_secret_scan_job_counts_and_hashes_findings_without_python_udfs(
    spark, larger_dir
):
    result_df = queries.secret_ledger_scan(spark, larger_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    actual = collect_by_id(result_df)
    for row in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist():
        secrets = expected_secrets(row["text"])
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = (
            sum(kind == rule[0] for kind, _, _ in secrets) for rule in REFERENCE_RULES
        )
        assert actual[row["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
