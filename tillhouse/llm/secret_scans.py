"""Detect and redact credentials incrementally, using a ledger to avoid rescanning content with the same rule.

The input may contain every version of every path. Each text is identified by its SHA-256, and each rule by a hash of
its definition. The ledger is a Parquet directory in which each row records the rule versions that one blob was
scanned with, and their findings. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import attach, content_hash, text_or_empty
from tillhouse.operators.ranking import cumulative_window
from tillhouse.storage.files import Folder
from tillhouse.storage.workspace import materialize_with_metric

_LEDGER_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule: bigint, start: bigint, end: bigint>>"
_PAGE_LENGTH = 1024


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports the leftmost non-overlapping matches of a Java regex, unless their ``group`` is too short.

    The pattern must not match the empty string. If ``group`` is set, it also must not look outside its own match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus other well-known credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,256}+:[^\s/@]{6,256}+@"),
)


def scan_secrets(
    df: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Positions are zero-based code point offsets, end exclusive. Findings are sorted by start and then by rule order,
    and those from different rules may overlap. Null and empty texts have none; duplicate texts are scanned once.
    """
    update_ledger(df, ledger_dir, rules)
    rule_position = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
    findings_df = (
        _read_ledger(df, ledger_dir)
        .select("blob", F.inline("findings"))
        .withColumn("place", rule_position)
    )
    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
    kinds = F.lit([rule.kind for rule in rules])

    def label_finding(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["place"])
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    secrets_df = (
        findings_df.where("place > 0")
        .groupBy("blob")
        .agg(F.transform(sorted_findings, label_finding).alias("secrets"))
    )
    scanned_df = attach(df, content_hash(), secrets_df, "blob")
    return scanned_df.withColumn("secrets", F.coalesce("secrets", F.array()))


def update_ledger(
    df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    broadcast_blobs: int = 500_000,
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results.

    An existing ledger is first checked using only content hashes. If at most ``broadcast_blobs`` blobs need scanning,
    a broadcast join selects their texts so that no other text is shuffled. If none do, nothing is written.

    Each row is self-contained, so interrupted or concurrent runs leave the ledger valid.
    """
    ledger_df = _read_ledger(df, ledger_dir)
    blobs_df = df.select(content_hash().alias("blob"), text_or_empty().alias("text"))
    unscanned_df = _find_unscanned_blobs(blobs_df, ledger_df, rules)
    if not ledger_df.isEmpty():
        pending_df, n_pending = materialize_with_metric(
            _find_unscanned_blobs(blobs_df.drop("text"), ledger_df, rules),
            "unseen",
            F.count("*"),
        )
        if not n_pending:
            return
        if n_pending <= broadcast_blobs:
            unscanned_df = blobs_df.join(
                F.broadcast(pending_df), "blob"
            ).dropDuplicates(["blob"])
    _scan_blobs(unscanned_df, rules).write.mode("append").parquet(ledger_dir)


def redact(scanned_df: DataFrame, placeholder: str = "<redacted>") -> DataFrame:
    """Replace each span of ``text`` covered by ``secrets``. Nulls and texts without findings are unchanged."""
    # With starts and ends sorted independently, text is kept wherever the next start comes after an end.
    gap_starts = F.array_prepend(
        F.sort_array(F.col("secrets")["end"]), F.lit(0).cast("bigint")
    )
    gap_ends = F.array_append(
        F.sort_array(F.col("secrets")["start"]), F.length("text").cast("bigint")
    )
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, index: (gap["start"] < gap["end"])
        | index.isin(0, F.size("secrets")),
    )

    def extract_gap(pages: Column, gap: Column) -> Column:
        """Extract a gap's text from short pages, because seeking to a position scans a string from its start."""
        page_indices = F.sequence(
            *((gap[bound] / _PAGE_LENGTH).cast("int") for bound in ("start", "end"))
        )
        page_text = F.array_join(
            F.transform(page_indices, lambda index: F.get(pages, index)), ""
        )
        return F.substr(
            page_text, gap["start"] % _PAGE_LENGTH + 1, gap["end"] - gap["start"]
        )

    all_pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PAGE_LENGTH}}}+"), 0)
    parts = _evaluate_once(
        all_pages,
        lambda pages: F.transform(retained_gaps, lambda gap: extract_gap(pages, gap)),
    )
    redacted = F.when(F.size("secrets") > 0, F.array_join(parts, placeholder))
    return scanned_df.withColumn("text", redacted.otherwise(F.col("text")))


def _find_unscanned_blobs(
    blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per blob that still needs scanning, with its missing rule versions in ``rules``."""
    scanned_rules_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    pending_rules = F.array_except(
        _rule_versions(rules), F.coalesce("seen", F.array())
    ).alias("rules")
    joined_df = blobs_df.dropDuplicates(["blob"]).join(scanned_rules_df, "blob", "left")
    return joined_df.select(*blobs_df.columns, pending_rules).where(F.size("rules") > 0)


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob. Spark does not expose match offsets, so derive them as running sums of gap and match lengths."""
    matches_df = blobs_df.select(
        "blob",
        "rules",
        F.inline_outer(F.concat(*map(_find_matches, dict.fromkeys(rules)))),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        cumulative_window(["blob", "rule"], "number")
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    findings = F.collect_list(F.when(F.col("counts"), finding))
    return (
        matches_df.withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(findings.alias("findings"))
    )


def _find_matches(rule: SecretRule) -> Column:
    def build_match_struct(pair: Column, index: Column) -> Column:
        value = (
            F.regexp_extract(pair["match"], rule.pattern, rule.group)
            if rule.group
            else pair["match"]
        )
        return F.struct(
            F.lit(rule.version).cast("bigint").alias("rule"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            (F.length(value) >= rule.min_length).alias("counts"),
        )

    def pair_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        pairs = F.zip_with(
            gaps,
            matches,
            lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
        )
        return F.when(F.size(matches) > 0, F.transform(pairs, build_match_struct))

    match_structs = _evaluate_once(
        F.regexp_extract_all("text", F.lit(rule.pattern), 0), pair_with_gaps
    )
    return F.coalesce(
        F.when(F.array_contains("rules", rule.version), match_structs), F.array()
    )


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``function`` references it."""
    return F.transform(F.array(value), function)[0]


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<bigint>")


def _read_ledger(df: DataFrame, ledger_dir: str) -> DataFrame:
    Folder(df.sparkSession, ledger_dir).create()
    return df.sparkSession.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)
