"""Detect credentials in texts and classify them as live or examples based on how widely they are shared.

Regex rules extract candidates. Values are hashed before leaving the task, and distinct repositories and
owners are counted per hash across the corpus. A value shared by many owners is assumed to be copied from
documentation or a template. A high-entropy value with a single owner is probably live.

Matches of the three base rules are always reported, along with their verdict. Other high-entropy strings
are too common to report unconditionally, so they are included only if their verdict is ``live``.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tagatlas.llm.batches import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    clean_text,
    select_keyed_rows,
    select_keyed_texts,
    map_slices,
    materialize_with_cleanup,
)
from tagatlas.operators.joins import is_broadcastable, join_aggregate
from tagatlas.storage.scratch import release_materialized

LIVE = "live"
EXAMPLE = "example"
UNCERTAIN = "uncertain"
REDACTION_MARKER = "[SECRET]"
FINDING_TYPE = "struct<kind: string, start: int, end: int, verdict: string, n_repositories: bigint, n_owners: bigint>"


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule. The last capture group of each leftmost match is a candidate if it meets ``min_length``."""

    kind: str
    pattern: str
    min_length: int


BASE_RULES = (
    DetectionRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    DetectionRule("access", r"(AKIA[A-Z0-9]{12,})", 16),
    DetectionRule("hex", r"([0-9a-f]{32,})", 32),
)
OPAQUE_RULE = DetectionRule("opaque", r"([A-Za-z0-9+/_-]{24,})", 24)
RULES = (*BASE_RULES, OPAQUE_RULE)

# A value looks random if it has at least this many bits of entropy per character and contains no placeholder.
MIN_ENTROPY = 2.5
_PLACEHOLDER_PATTERN = re.compile(
    "(?i)example|sample|dummy|changeme|placeholder|redacted|password|your_|xxxxx|1234567|abcdefg"
)
# A generated token uses all of these character classes and, unlike an identifier or path, is not mostly words.
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]")
_WORD_LIKE_PATTERN = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{4,}|[0-9]{3,}|[/_-]")
MAX_WORD_SHARE = 0.65


@dataclass(frozen=True)
class OwnershipThresholds:
    """A value with at most ``live_owners`` owners can be live. Above that, reaching either other threshold makes it an example."""

    live_owners: int = 1
    example_owners: int = 3
    example_repositories: int = 100


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: OwnershipThresholds = OwnershipThresholds(),
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (``FINDING_TYPE``) for each row, with findings sorted by start, then rule.

    Positions are code point offsets into the full ``text``, with an exclusive end. Repositories are scoped
    to their owner, and null counts as a single owner or repository. A null text has no findings. Duplicate
    rows get the same findings and do not increase the repository count. Ids may be null, other columns
    are ignored, and empty input produces empty output.

    A finding spans the secret value. With ``whole_matches`` it spans the full regex match, so an
    assignment starts at its keyword. In both cases the verdict is based on the value.
    """
    scanned = _scan(docs, repository, owner, whole_matches)
    findings = coalesce("findings", array().cast(f"array<{FINDING_TYPE}>"))
    return scanned.join(
        _aggregate_findings(scanned, thresholds), ROW_KEY, "left"
    ).select("doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Replace every finding of :func:`scan_secrets` with ``[SECRET]``, preserving all rows and columns."""
    scanned = _scan(docs, repository, owner)
    findings_df = materialize_with_cleanup(_aggregate_findings(scanned, thresholds))
    release_materialized(scanned)
    if is_broadcastable(findings_df.select(explode("findings"))):
        findings_df = broadcast(findings_df)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist(), strict=True)
        return pa.array(
            [_redact(text, spans) if spans else None for text, spans in pairs],
            pa.string(),
        )

    text_to_redact = when(col("findings").isNotNull(), clean_text(col("row.text")))
    redacted_row = col("row").withField(
        "text", coalesce(redact_texts(text_to_redact, "findings"), "row.text")
    )
    return (
        select_keyed_rows(docs)
        .join(findings_df, ROW_KEY, "left")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _scan(
    docs: DataFrame, repository: Column, owner: Column, whole_matches: bool = False
) -> DataFrame:
    """Extract and materialize each row's ``candidates``, along with hashes of its owner and repository."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        # Prefilter with Arrow's linear-time regex engine, so positions are extracted only from the few matching texts.
        has_match = np.column_stack(
            [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
        )
        candidates = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(has_match.any(axis=1)):
            candidates[row] = list(
                _iter_candidates(
                    texts[row].as_py(),
                    np.flatnonzero(has_match[row]).tolist(),
                    whole_matches,
                )
            )
        return [*batch.drop_columns("text").columns, candidates]

    texts = select_keyed_texts(
        docs, xxhash64(owner).alias("owner"), xxhash64(repository).alias("repository")
    )
    schema = (
        f"doc_id bigint, {ROW_KEY_SCHEMA}, owner bigint, repository bigint,"
        " candidates array<struct<start: int, rule: int, end: int, value_hash: binary, looks_random: boolean>>"
    )
    return materialize_with_cleanup(map_slices(texts, scan_batch, schema))


def _aggregate_findings(
    scanned: DataFrame, thresholds: OwnershipThresholds
) -> DataFrame:
    """Return the ``findings`` for each row key that has at least one.

    Counts are aggregated in three stages to avoid skew. Even a value that appears in a third of all texts
    is partitioned first by repository and then by owner before the final rollup.
    """
    candidates = scanned.select(*ROW_KEY, "owner", "repository", inline("candidates"))
    frequencies = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_widely_shared = (n_owners >= thresholds.example_owners) | (
        n_repositories >= thresholds.example_repositories
    )
    has_few_owners = n_owners <= thresholds.live_owners
    verdict = (
        when(has_few_owners & col("looks_random"), LIVE)
        .when(is_widely_shared & ~has_few_owners, EXAMPLE)
        .otherwise(UNCERTAIN)
    )
    kind = lit([rule.kind for rule in RULES])[col("rule")]
    finding = struct(
        kind.alias("kind"), "start", "end", "verdict", n_repositories, n_owners
    )
    sorted_findings = array_sort(
        collect_set(struct("start", "rule", finding.alias("finding")))
    )
    return (
        join_aggregate(candidates, frequencies, "value_hash")
        .withColumn("verdict", verdict)
        .filter((kind != OPAQUE_RULE.kind) | (col("verdict") == LIVE))
        .groupBy(*ROW_KEY)
        .agg(sorted_findings["finding"].alias("findings"))
    )


def _iter_candidates(
    text: str, rule_indices: Iterable[int], whole_matches: bool
) -> Iterator[tuple[int, int, int, bytes, bool]]:
    covered = np.zeros(len(text), bool)
    for rule_index in rule_indices:
        rule = RULES[rule_index]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            (start, end), value = match.span(match.lastindex), match[match.lastindex]
            if len(value) < rule.min_length:
                continue
            if rule == OPAQUE_RULE and (
                covered[start:end].any() or not _looks_generated(value)
            ):
                continue
            covered[start:end] = True
            value_hash = hashlib.blake2b(value.encode(), digest_size=16).digest()
            yield (
                match.start() if whole_matches else start
            ), rule_index, end, value_hash, _looks_random(value)


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= MIN_ENTROPY and not _PLACEHOLDER_PATTERN.search(value)


def _looks_generated(value: str) -> bool:
    has_all_classes = all(
        re.search(char_class, value) for char_class in _CHARACTER_CLASSES
    )
    return has_all_classes and sum(
        map(len, _WORD_LIKE_PATTERN.findall(value))
    ) <= MAX_WORD_SHARE * len(value)


def _redact(text: str, findings: list[dict]) -> str:
    """Replace findings with the redaction marker, merging overlaps. ``findings`` must be sorted by start."""
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], REDACTION_MARKER]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
