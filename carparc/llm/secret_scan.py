"""Detect and redact credentials using regex rules for known formats and a character-level network for the rest.

The network scores each candidate string in context. It is trained on labelled findings and calibrated on
a held-out split, which also determines the highest threshold that meets the target recall. The network
can only add findings; rule matches are always reported.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    octet_length,
    pmod,
    right,
    transform,
    xxhash64,
)

from carparc.llm.character_network import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    Candidate,
    CharacterNetwork,
    train_network,
)
from carparc.llm.columns import limit_arrow_batch_size, with_text_columns
from carparc.llm.fitting import Calibration, fit_calibration
from carparc.llm.sampling import bounded_sample
from carparc.llm.secret_examples import generate_synthetic_findings
from carparc.llm.texts import to_utf8_bytes, iter_text_slices

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
LEARNED_KIND = "learned"

_SPANS_SCHEMA = "secrets array<struct<kind string, start long, end long, value_start long, probability double>>"
_CALIBRATION_SHARE = 0.25


class Span(NamedTuple):
    """Offsets of a full match. The secret value runs from ``value_start`` to ``end``, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports matches of ``pattern`` whose value has at least ``min_length`` characters.

    The value is the last capture group, or the full match if there is none. ``hint`` is an RE2 prefilter
    that lets most texts skip the full search. It must match every text that the rule matches.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches as end-exclusive code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value_group = match.lastindex or 0
            if len(match[value_group]) >= self.min_length:
                yield Span(self.kind, *match.span(), match.start(value_group))


# Regex rules for credential assignments, access key IDs and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        hint="(?i)passw|secret|token|api_?key",
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20, hint="AKIA"),
    Rule("hex", "[0-9a-f]{24,}", min_length=24, hint="[0-9a-f]{24}"),
)

# Candidates for the network: runs of token characters that are long, contain a digit or use camel case.
_TOKEN_CHAR = r"[\w+/.-]"
CANDIDATE_RULE = Rule(
    LEARNED_KIND,
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}}|{_TOKEN_CHAR}*?(?:\d|[a-z][A-Z])){_TOKEN_CHAR}{{7,}}[\w+/-]={{0,2}}",
    min_length=8,
    hint=rf"{_TOKEN_CHAR}{{20}}|\d{_TOKEN_CHAR}{{4}}|{_TOKEN_CHAR}{{4}}\d|[a-z][A-Z]",
)
_ALL_RULES = (*RULES, CANDIDATE_RULE)
_KINDS = [rule.kind for rule in _ALL_RULES]
# Candidates that are clearly not credentials: plain words, and numbers with no letters.
_ALLOWLIST_PATTERN = (
    r"[A-Z]?[a-z.-]+\d{0,4}(\.[a-z]+)*|[A-Z.-]+\d{0,4}(\.[A-Z]+)*|[\d./-]+"
)


@dataclass(frozen=True)
class SecretScanner:
    """A fitted scanner: the trained network, its calibration and the probability threshold for reporting a candidate."""

    network: CharacterNetwork
    calibration: Calibration
    threshold: float

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``probability`` of every finding.

        A finding covers the full match, so an assignment starts at its key name and the secret at ``value_start``.
        Findings are sorted by start, then in ``RULES`` order, with learned findings last. Offsets are in code
        points and end-exclusive. Null or empty texts have no findings. Each text is scanned in full and
        independently, so duplicate rows get identical results. An existing ``secrets`` column is replaced; other
        columns pass through.
        """

        def scan_texts(batch: pa.Array) -> dict[str, list]:
            secrets = [[] for _ in range(len(batch))]
            for row_idx, _, findings in self._findings(batch):
                secrets[row_idx] = sorted(
                    findings, key=lambda finding: (finding[1], _KINDS.index(finding[0]))
                )
            return {"secrets": secrets}

        return with_text_columns(docs, scan_texts, _SPANS_SCHEMA)

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace secret values in ``text`` with ``mask`` and add the finding count as ``n_secrets``.

        Overlapping values share one mask. Texts without findings, including nulls, are unchanged. An existing
        ``n_secrets`` column is replaced; other columns pass through.
        """

        def redact_texts(batch: pa.Array) -> dict:
            redacted = [None] * len(batch)
            counts = [0] * len(batch)
            for row_idx, text, findings in self._findings(batch):
                redacted[row_idx], counts[row_idx] = _mask_findings(
                    text, findings, mask
                ), len(findings)
            return {
                "text": pc.coalesce(pa.array(redacted, batch.type), batch),
                "n_secrets": counts,
            }

        return with_text_columns(docs, redact_texts, "text string, n_secrets long")

    def _findings(self, batch: pa.Array) -> Iterator[tuple[int, str, list[tuple]]]:
        scanned_rows = list(_scan_batch(batch))
        candidates = [
            _extract_candidate(text, span)
            for _, text, spans in scanned_rows
            for span in spans
        ]
        probabilities = iter(self.calibration(self.network.logits(candidates)).tolist())
        for row_idx, text, spans in scanned_rows:
            scored = [
                (*span, probability) for span, probability in zip(spans, probabilities)
            ]
            if findings := [
                span
                for span in scored
                if span[0] != LEARNED_KIND or span[-1] >= self.threshold
            ]:
                yield row_idx, text, findings


def fit_secret_scanner(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = 20_000,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on a seeded sample of at most ``max_findings`` distinct labelled findings per class.

    ``findings`` must match ``FINDINGS_SCHEMA``. Rows with a null or empty value or a null label are ignored,
    and null context is treated as empty.

    Raises:
        ValueError: if a class has too few findings to both train and calibrate.
    """
    valid_df = findings.filter("value <> '' AND is_secret IS NOT NULL").select(
        right(coalesce("before", lit("")), lit(CONTEXT_BEFORE)).alias("before"),
        "value",
        left(coalesce("after", lit("")), lit(CONTEXT_AFTER)).alias("after"),
        "is_secret",
    )
    # Weight by length, since a very long value costs as much to process as many short ones.
    weight = ceil(length("value") / 256)
    sample_hash = xxhash64(lit(seed), *valid_df.columns)
    sample_df = bounded_sample(
        valid_df.distinct(), sample_hash, max_findings, weight, col("is_secret")
    )
    # Split by value so that a repeated secret cannot leak between the training and calibration sets.
    is_held_out = (
        pmod(xxhash64(lit(seed), "value"), lit(1000)) < 1000 * _CALIBRATION_SHARE
    )
    rows = sorted(sample_df.withColumn("unseen", is_held_out).collect())
    if len({(row.is_secret, row.unseen) for row in rows}) < 4:
        raise ValueError(
            "too few labelled findings: secrets and harmless ones are needed to train and to calibrate"
        )

    def get_split(held_out: bool) -> tuple[list[Candidate], np.ndarray]:
        split_rows = [row for row in rows if row.unseen == held_out]
        return [Candidate(*row[:3]) for row in split_rows], np.array(
            [row.is_secret for row in split_rows]
        )

    network = train_network(*get_split(held_out=False), seed)
    candidates, is_secret = get_split(held_out=True)
    logits = network.logits(candidates)
    calibration = fit_calibration(logits, is_secret)
    return SecretScanner(
        network,
        calibration,
        recall_threshold(calibration(logits[is_secret]), min_recall),
    )


def recall_threshold(probabilities: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, with an expected recall of at least ``min_recall``.

    A new secret is equally likely to take any rank among the n given scores, so it falls below the kth lowest
    with probability k / (n + 1). If n is too small to guarantee the target, the lowest score is used.
    """
    rank = max(int((1 - min_recall) * (len(probabilities) + 1)), 1)
    return min(float(np.sort(probabilities)[rank - 1]), 0.5)


def bootstrap_findings(
    docs: DataFrame, max_bytes: int = 32 << 20, n_synthetic: int = 8000, seed: int = 0
) -> DataFrame:
    """Build weakly labelled findings (``FINDINGS_SCHEMA``) for an unreviewed corpus.

    In a seeded sample of at most ``max_bytes`` of text, rule matches are labelled as secrets, and plain words
    and numbers as non-secrets. Other candidates and allowlisted rule matches are omitted. ``n_synthetic``
    generated examples cover formats that the rules miss. Add reviewed findings as they become available.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                findings = [
                    (*_extract_candidate(text, span), span.kind != LEARNED_KIND)
                    for _, text, spans in _scan_batch(batch["text"][row_slice])
                    for span in spans
                    if (span.kind == LEARNED_KIND)
                    == bool(
                        re.fullmatch(
                            _ALLOWLIST_PATTERN, text[span.value_start : span.end]
                        )
                    )
                ]
                yield from _to_arrow_table(findings).to_batches()

    texts_df = docs.select(col("text").cast("string"))
    sample_df = bounded_sample(
        texts_df, xxhash64(lit(seed), "text"), max_bytes, weight=octet_length("text")
    )
    synthetic = [
        (*candidate, is_secret)
        for candidate, is_secret in generate_synthetic_findings(n_synthetic, seed)
    ]
    corpus_findings_df = limit_arrow_batch_size(sample_df).mapInArrow(
        label_batches, FINDINGS_SCHEMA
    )
    return corpus_findings_df.union(
        docs.sparkSession.createDataFrame(_to_arrow_table(synthetic))
    )


def _to_arrow_table(findings: list[tuple[str, str, str, bool]]) -> pa.Table:
    schema = pa.schema(
        dict.fromkeys(Candidate._fields, "string") | {"is_secret": "bool"}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, finding)) for finding in findings], schema
    )


def format_spans(secrets: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries, without exposing the secret values."""
    return array_join(
        transform(secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def _scan_batch(batch: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, spans) for each row that passes a prefilter, with spans sorted by ``value_start``.

    Candidates contained in the value of a rule match are dropped.
    """
    texts = to_utf8_bytes(batch)
    hint_mask = np.array(
        [
            pc.match_substring_regex(texts, rule.hint).to_numpy(zero_copy_only=False)
            for rule in _ALL_RULES
        ]
    )
    for row_idx in np.flatnonzero(hint_mask.any(axis=0)).tolist():
        text = texts[row_idx].as_py().decode(errors="replace")
        matches = [
            span
            for rule, hit in zip(_ALL_RULES, hint_mask[:, row_idx])
            if hit
            for span in rule.spans(text)
        ]
        spans, max_rule_end = [], 0
        for span in sorted(matches, key=lambda span: span.value_start):
            if span.kind != LEARNED_KIND:
                max_rule_end = max(max_rule_end, span.end)
            if span.kind != LEARNED_KIND or span.end > max_rule_end:
                spans.append(span)
        yield row_idx, text, spans


def _extract_candidate(text: str, span: Span) -> Candidate:
    start, end = span.value_start, span.end
    return Candidate(
        text[max(start - CONTEXT_BEFORE, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_AFTER],
    )


def _mask_findings(text: str, findings: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, _, end, value_start, _ in findings:
        if value_start >= cursor:
            parts += [text[cursor:value_start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
