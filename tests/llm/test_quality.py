"""Quality metrics match brute force, and the failed-rule bitmask supports policy evaluation."""

import random
import re
from collections import Counter

import regex
from pyspark.sql.functions import lit

from flatledger.llm import quality
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    words,
)

# One synthetic text per rule, constructed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_windows": f"{generate_text(1, 30)} {generate_text(1, 30)}",
    "symbols": " | ".join(words(1, 60)),
    "repeated_lines": "\nmenu\nmenu\n".join(words(1, 60)),
    "word_length": " ".join(word * 5 for word in words(1, 60)),
    "few_letters": " ".join(map(str, range(100, 160))),
    "capitals": generate_text(1, 60).upper(),
    "exclamations": "! ".join(words(1, 60)),
    "broken_characters": "� ".join(words(1, 60)),
    "bullet_lines": "".join(f"• {word}\n" for word in words(1, 60)),
    "ellipsis_lines": "...\n".join(words(1, 60)),
    "short": generate_text(1, 20),
    "too_many_words": generate_text(1, 100_001),
}


def brute_force_quality_metrics(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letters": len(regex.findall(r"[\p{L}\p{M}]", text)),
        "n_capitals": len(regex.findall(r"\p{Lu}", text)),
    }


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a ", "B&\n", "a\t", "\r\n", "\x0b"]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    rows += [(200, "a " * 8), (201, "a " * 9), (202, "ab " * 50_000)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "N_WORDS", lit("old")
    )
    metric_rows = quality.with_quality_metrics(docs).collect()
    assert [row[:2] for row in metric_rows] == rows
    for row in metric_rows:
        expected = brute_force_quality_metrics(row.text or "")
        assert {name: row[name] for name in expected} == expected


def test_stored_metrics_support_all_policies_and_ablations(spark, tmp_path):
    rows = [*LOW_QUALITY_TEXTS.items(), ("clean", generate_text(1, 60)), ("null", None)]
    docs = spark.createDataFrame(rows, "name string, text string")
    quality.with_quality_metrics(docs).drop("text").write.parquet(
        str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    failures_by_doc = {
        row.name: {
            rule.name for rule in quality.RULES if row.failed_rules >> rule.bit & 1
        }
        for row in metrics_df.collect()
    }
    short_doc_failures = dict.fromkeys(
        ["too_few_words", "null"], {"too_few_words", "short"}
    )
    assert failures_by_doc == {
        name: {name} for name in LOW_QUALITY_TEXTS
    } | short_doc_failures | {"clean": set()}
    newly_rejected = metrics_df.filter(
        quality.WEB_POLICY_V1.keeps() & ~quality.WEB_POLICY_V2.keeps()
    )
    assert collect_sorted_rows(newly_rejected, "name") == [
        ("broken_characters",),
        ("capitals",),
        ("exclamations",),
    ]

    policies = {
        (policy.name, policy.version): set(policy.rules) for policy in quality.POLICIES
    }
    ablations = quality.compute_rule_ablations(metrics_df).collect()
    assert len(ablations) == len(policies) * len(quality.RULES)
    for row in ablations:
        rules = policies[row.policy, row.version]
        assert row.is_active == (row.rule in rules)
        assert row.failing == sum(
            row.rule in failures for failures in failures_by_doc.values()
        )
        assert row.kept == sum(
            not failures & rules for failures in failures_by_doc.values()
        )
        toggled_rules = rules ^ {row.rule}
        assert row.kept_if_switched == sum(
            not failures & toggled_rules for failures in failures_by_doc.values()
        )
    assert quality.compute_rule_ablations(metrics_df.limit(0)).count() == 0


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, None),
        (3, LOW_QUALITY_TEXTS["symbols"]),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "failed_rules", lit("own")
    )
    filtered_df = quality.apply_quality_policy(docs)
    assert collect_sorted_rows(filtered_df) == [(*rows[0], "own")] * 2
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("array_remove(") == 1
