"""All credentials in these tests are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quoteloom.llm import jobs, secret_scan
from quoteloom.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    collect_tuples,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_findings_match_reference_patterns_on_edge_cases(
    spark, without_broadcasts
):
    fragments = [
        *"token API_KEY paſſword Secret = AKIA QWERTYU 0a1b2c3d".split(),
        " : ",
        '"',
        "😀 ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    long_text = f"{random_text(1, 50_000)} {'0123456789abcdef ' * 3000}{'f' * 100_000}"
    rows = make_edge_case_rows([long_text, "token=password = abcdefghijklmnop", *texts])
    results = collect_tuples(scan_secrets(make_corpus(spark, rows), owner="owner"))
    spans = [
        (doc_id, [tuple(f[:3]) for f in findings if f.base])
        for doc_id, findings in results
    ]
    assert spans == sorted(
        (doc_id, reference_secret_spans(text)) for doc_id, text in drop_null_ids(rows)
    )
    assert {kind for _, doc_spans in spans for kind, *_ in doc_spans} == set(
        REFERENCE_RULES
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    example_token = "k8Qz3Lm0Pv7Rw2"
    live_secret = "Zx9Tq4Nb1Hs6Jd"
    example_password = "u7Yh2Kd9"
    live_password = "r5Vn8Wc3"
    rows = [
        *(
            (f"token={example_token} db://app:{example_password}@host", owner)
            for owner in "abc"
        ),
        *((f"secret: '{live_secret}'", "a") for _ in range(30)),
        *((f"db://app:{live_password}@host", None) for _ in range(3)),
        ("password=changeme-please", "b"),
    ]
    documents = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    findings_df = scan_secrets(documents).select(F.inline("findings"))
    assert set(
        collect_tuples(findings_df, "kind", "owners", "repositories", "verdict")
    ) == {
        ("assign", 3, 3, "example"),
        ("assign", 1, 30, "live"),
        ("url", 1, 3, "live"),
        ("assign", 1, 1, "placeholder"),
    }


def test_job_hashes_base_findings_without_python_udfs(spark, data_dirs, monkeypatch):
    stored_dfs, original_store = [], secret_scan.store

    def store_spy(rows, label):
        stored_dfs.append(rows)
        return original_store(rows, label)

    monkeypatch.setattr(secret_scan, "store", store_spy)
    texts = dict(read_dataset_rows(data_dirs["medium"]))
    result_df = jobs.secret_ownership(spark, data_dirs["medium"])
    for df in (*stored_dfs, result_df):
        physical_plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Arrow|Pandas|RDD", physical_plan)
    for row in result_df.collect():
        spans = reference_secret_spans(texts.pop(row.doc_id))
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
    assert not texts


def test_empty_table_has_no_findings(spark):
    assert scan_secrets(make_corpus(spark, []), owner="owner").isEmpty()
