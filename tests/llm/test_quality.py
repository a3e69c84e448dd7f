"""Tests for quality metrics, filtering policies and rule ablations. The low-quality texts are synthetic."""

from fundflow.llm import quality, queries
from fundflow.llm.definitions import BASE_MEASUREMENTS_SQL
from fundflow.llm.documents import read_documents, read_labels
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    collect_rows,
    collect_sorted_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def make_ledger(spark, *failed_rules):
    rows = [
        (quality.rule_mask(rule_names), 10**index)
        for index, rule_names in enumerate(failed_rules)
    ]
    return make_df(spark, "failures long, n_words long", rows)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "é😀\xa0x <#>\n\n \n \né😀\xa0x <#>\né😀\xa0x <#>\r",
        "a b c",
        "",
        None,
    ]
    assert collect_sorted_rows(
        quality.compute_quality_metrics(make_corpus(spark, enumerate(texts))),
        *BASE_COLUMNS,
    ) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 6, 21, 9, 1, 6),
        (3, 3, 3, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
        (5, 0, 0, 0, 0, 0),
    ]


def test_each_rule_sets_its_own_bit(spark):
    text = generate_text(1)
    failing_texts = {
        "few_words": generate_text(1, 49),
        "repeated_phrases": f"{text} {text}",
        "many_symbols": text.replace(" ", "# "),
        "odd_word_length": " ".join(word * 4 for word in text.split()),
        "repeated_lines": "\n".join(
            f"{generate_text(seed, 20)}\nRead more" for seed in range(5)
        ),
        "shouting": text.upper(),
        "few_letters": text.replace(" ", "123456 "),
        "short_lines": text.replace(" ", "\n"),
    }
    metrics_df = quality.compute_quality_metrics(
        make_corpus(spark, enumerate([*failing_texts.values(), generate_text(1, 50)]))
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "failures") == list(
        enumerate([*[quality.rule_mask([name]) for name in failing_texts], 0])
    )


def test_policies_use_only_stored_failure_bitmask(spark):
    metrics_df = make_ledger(
        spark,
        [],
        ["short_lines"],
        ["short_lines", "repeated_lines"],
        ["shouting"],
        ["few_words"],
    )
    accepted_df = quality.apply_policy(metrics_df).filter("kept")
    assert collect_sorted_rows(accepted_df, "n_words", "policy_version") == [
        (1, 2),
        (10, 2),
    ]
    assert collect_sorted_rows(
        quality.compare_policies(
            metrics_df, quality.BASE_POLICY, quality.CURRENT_POLICY
        )
    ) == [
        (False, False, 1, 10_000),
        (True, False, 2, 1_100),
        (True, True, 2, 11),
    ]


def test_ablation_recovers_only_documents_not_rejected_by_other_rules(spark):
    failed_rules = [
        ["shouting"],
        ["shouting", "few_words"],
        ["short_lines"],
        ["short_lines", "repeated_lines"],
    ]
    metrics_df = make_ledger(spark, *failed_rules)
    assert collect_sorted_rows(quality.compute_rule_ablations(metrics_df)) == [
        ("few_words", 1, 0, 0, ["shouting"]),
        ("repeated_lines", 1, 1, 1_000, ["short_lines"]),
        ("short_lines", 2, 1, 1_000, []),
        ("shouting", 2, 1, 1, []),
    ]


def test_filter_preserves_passing_edge_case_rows_and_columns(spark):
    rows = make_edge_case_rows()
    filtered_df = quality.filter_by_policy(
        with_clashing_columns(make_corpus(spark, rows))
    )
    expected_df = with_clashing_columns(
        make_corpus(spark, [row for row in rows if row[0] not in (2, 3, 4, 6)])
    )
    assert (filtered_df.columns, collect_sorted_rows(filtered_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(quality.filter_by_policy(make_corpus(spark))) == []
    assert (
        collect_rows(
            quality.compute_rule_ablations(
                quality.compute_quality_metrics(make_corpus(spark))
            )
        )
        == []
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        quality.filter_by_policy(read_documents(spark, str(sample_dir)))
    )
    assert plan.count("sort_array") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_sample_corpus_matches_sql_and_manual_labels(spark, sample_dir):
    metrics_df = queries.quality_ledger(spark, str(sample_dir))
    assert_matches_sql(
        metrics_df.select(*BASE_COLUMNS, "base_failed"),
        sample_dir,
        BASE_MEASUREMENTS_SQL,
    )
    labelled_rows = collect_rows(
        metrics_df.join(read_labels(spark, str(sample_dir)), "doc_id"),
        "kept",
        "quality",
        "base_failed",
    )
    assert not any(kept and base_failed for kept, _, base_failed in labelled_rows)
    label_matches = [
        kept == label for kept, label, base_failed in labelled_rows if not base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
