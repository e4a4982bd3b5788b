"""Test detection rules against reference regexes, and the network on unseen secrets. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from carparc.llm.character_network import Candidate, CharacterNetwork, to_windows
from carparc.llm.queries import secret_findings
from carparc.llm.secret_examples import generate_synthetic_findings
from carparc.llm.secret_scan import (
    FINDINGS_SCHEMA,
    LEARNED_KIND,
    fit_secret_scanner,
    recall_threshold,
    bootstrap_findings,
)
from carparc.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
HEX_SECRET = "0123456789abcdef" * 2
TRICKY = [
    f'é😀 API_KEY" : "{HEX_SECRET}" and AKIA{"Z7" * 8} but not AKIA{"Z" * 15}',
    f"token: token: swallowed passwd=short ſecret=folded1 {HEX_SECRET[:23]} {HEX_SECRET[:24]}",
    "Password='x9.Qr+lm/Tz'" + "f" * 50_000,
]


def plain_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


@pytest.fixture(scope="module")
def scanner(spark, medium_dir):
    return fit_secret_scanner(
        bootstrap_findings(read_corpus_table(spark, medium_dir, "documents"))
    )


def test_query_rule_based_findings_match_reference(spark, small_dir, tmp_path):
    texts = [
        *TRICKY,
        *EDGE_CASE_TEXTS,
        *[
            row.text
            for row in read_corpus_table(spark, small_dir, "documents").collect()
        ],
    ]
    with_conflicting_columns(
        create_documents_df(spark, texts), "secrets", "spans"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    results = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, expected in zip(results, map(plain_spans, texts), strict=True):
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(LEARNED_KIND)
        ] == expected


def test_assignment_span_starts_at_variable_name(spark, scanner):
    (row,) = scanner.scan(
        create_documents_df(spark, [f'😀 Token = "{HEX_SECRET}"'])
    ).collect()
    assert [span[:3] for span in row.secrets] == [("assign", 2, 43), ("hex", 11, 43)]
    assert [row.text[span.value_start : span.end] for span in row.secrets] == [
        HEX_SECRET,
        HEX_SECRET,
    ]


def test_detects_unseen_secrets_with_high_recall_and_few_false_positives(
    spark, scanner
):
    rng = random.Random(0)
    examples = generate_synthetic_findings(1200, seed=99)
    texts = [
        f"{generate_text(rng, 20)} {''.join(candidate)} {generate_text(rng, 20)}"
        for candidate, _ in examples
    ]
    flagged = np.array(
        [
            bool(row.secrets)
            for row in sorted(scanner.scan(create_documents_df(spark, texts)).collect())
        ]
    )
    is_secret = np.array([label for _, label in examples])
    assert flagged[is_secret].mean() >= 0.97
    assert flagged[~is_secret].mean() <= 0.08


def test_ordinary_documents_have_no_learned_findings(spark, scanner, small_dir):
    scanned_df = scanner.scan(read_corpus_table(spark, small_dir, "documents"))
    assert scanned_df.filter(
        f"exists(secrets, span -> span.kind = '{LEARNED_KIND}')"
    ).isEmpty()


def test_redacts_overlapping_spans_once_and_secrets_at_end_of_long_text(spark, scanner):
    long_text = generate_text(random.Random(0), 60_000)
    redactions = {
        f'é token = "{HEX_SECRET}" end': 'é token = "[REDACTED]" end',
        f"{long_text} ghp_Zq81LmXv02Pa7TkWn4Hc9RbYe35UdJs6GfAo.": f"{long_text} [REDACTED].",
    }
    texts = [*redactions, *redactions, *EDGE_CASE_TEXTS[:-1]]
    redacted_df = scanner.redact(
        with_conflicting_columns(create_documents_df(spark, texts), "n_secrets")
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        redactions.get(text, text) for text in texts
    ]
    assert scanner.scan(redacted_df).filter("size(secrets) > 0").isEmpty()
    assert scanner.redact(create_documents_df(spark, [])).isEmpty()


def test_threshold_meets_target_recall():
    probabilities = np.arange(1, 1000) / 10_000
    assert (probabilities >= recall_threshold(probabilities, 0.95)).sum() == 950
    assert recall_threshold(probabilities[:5], 0.99) == probabilities[0]
    assert recall_threshold(probabilities + 0.9, 0.95) == 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharacterNetwork(
        *(
            param.astype(np.float64)
            for param in CharacterNetwork.untrained(rng).parameters
        )
    )
    codes, _ = to_windows(
        [Candidate("key = ", "Zq81LmXv02Pa", " x"), Candidate("", "plain-word1", "")]
    )
    targets = np.array([1.0, 0.0])

    def compute_loss():
        logits = network.forward(codes).logits
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for parameter, gradient in zip(
        network.parameters, network.gradients(codes, targets)
    ):
        perturbation = rng.normal(size=parameter.shape) * 1e-8
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_fit_rejects_single_class_findings(spark):
    findings_df = create_df(
        spark,
        [(None, f"value{number}", None, True) for number in range(50)],
        FINDINGS_SCHEMA,
    )
    with pytest.raises(ValueError, match="too few labelled findings"):
        fit_secret_scanner(findings_df)
