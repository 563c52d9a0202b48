"""Tests for quality statistics against a reference, and for decision lists against known rules and held-out labels."""

import random
import re

from pyspark.sql.functions import col, expr, lit, struct

from acreline.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from acreline.llm.quality import drop_low_quality, fit_quality_rules, text_statistics
from acreline.llm.queries import quality_verdicts
from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)

POINT_SCHEMA = "x double, y double, z double, positive boolean"


def reference_statistics(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)
    ]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_words = len(
        {
            start + n
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts
            for n in range(5)
        }
    )
    duplicate_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        duplicate_lines,
        repeated_words,
    )
    return *counts, len(words) < 10 or 100 * repeated_words > 20 * len(words)


def test_edge_case_text_statistics_match_reference(spark, tmp_path):
    rng = random.Random(12)
    fragments = [
        "a",
        "a ",
        "b ",
        "É😀 ",
        "#$",
        "<|>",
        "\n",
        "\n",
        "\r",
        "\v",
        "\x1c",
        "\x00",
        "\N{NO-BREAK SPACE}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    text_at_threshold = f"a b c d e {random_text(rng, 40)} a b c d e"
    texts += [
        None,
        "",
        " \n ",
        "a " * 6,
        random_text(rng, 9),
        random_text(rng, 10),
        text_at_threshold,
        random_text(rng, 150_000) * 2,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    with_extra_columns(
        create_df(spark, TEXT_SCHEMA, rows), "statistics", "kept"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, None), (None, 0), (2, 1), (2, 1), (9999, 0)]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = [
        (doc_id, *(stats := reference_statistics(text)), not stats[-1], None)
        for doc_id, text in rows
    ]
    assert sorted_rows(quality_verdicts(spark, str(tmp_path)).collect()) == sorted_rows(
        expected
    )


def test_recovers_known_rules_from_noisy_labels(spark):
    rng = random.Random(2)
    points = [
        (rng.uniform(-1, 1), rng.uniform(0, 900), rng.choice([None, 0.0, rng.random()]))
        for _ in range(9000)
    ]
    true_labels = [(x >= 0.4 and y < 300) or (z or 0) >= 0.8 for x, y, z in points]
    noisy_rows = [
        (*point, label != (rng.random() < 0.03))
        for point, label in zip(points[:6000], true_labels)
    ]
    train_df = create_df(spark, POINT_SCHEMA, [*noisy_rows, (0.0, 0.0, 0.0, None)])
    model = learn_decision_list(train_df, struct("x", "y", "z"), col("positive"))
    top_rule_conditions = [
        sorted(condition[:2] for condition in rule.conditions)
        for rule in model.rules[:2]
    ]
    assert sorted(top_rule_conditions) == [[("x", True), ("y", False)], [("z", True)]]
    assert sum(rule.positives + rule.negatives for rule in model.rules[2:]) < 20

    held_out_df = create_df(
        spark,
        POINT_SCHEMA,
        [(*point, label) for point, label in zip(points[6000:], true_labels[6000:])],
    )
    sql_predicate = expr(" OR ".join(f"({rule})" for rule in model.rules)).eqNullSafe(
        True
    )
    predictions = held_out_df.select(
        "positive", model.first_rule(struct("x", "y", "z")).isNotNull(), sql_predicate
    ).collect()
    assert all(matched == sql_matched for _, matched, sql_matched in predictions)
    assert sum(label == matched for label, matched, _ in predictions) > 0.99 * len(
        predictions
    )
    first_rule = model.rules[0]
    matched_rows = train_df.filter(str(first_rule)).dropna(subset="positive").collect()
    assert (first_rule.positives, first_rule.negatives) == tuple(
        sum(row.positive == label for row in matched_rows) for label in (1, 0)
    )


def test_learned_rules_generalize_to_held_out_documents(spark, large_dir):
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_df = docs.join(labels, "doc_id").filter("doc_id % 2 = 0")
    rules = fit_quality_rules(
        train_df, text_statistics(col("text")), col("quality") == 1
    )
    retained_ids = {
        row.doc_id for row in drop_low_quality(docs, rules).select("doc_id").collect()
    }
    held_out_rows = docs.join(labels, "doc_id").filter("doc_id % 2 = 1").collect()
    prefiltered_rows = [
        row for row in held_out_rows if not reference_statistics(row.text)[-1]
    ]
    for quality, min_recall in ((1, 0.995), (0, 0.95)):
        correct = [
            (row.doc_id in retained_ids) == quality
            for row in prefiltered_rows
            if row.quality == quality
        ]
        assert correct and sum(correct) >= min_recall * len(correct)


def test_quality_filter_leaves_passing_rows_unchanged(spark):
    valid_text = random_text(random.Random(1), 30)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (2, valid_text.upper()),
        (3, None),
        (None, valid_text),
    ]
    docs = with_extra_columns(
        create_df(spark, TEXT_SCHEMA, rows), "statistics", "capital_share"
    )
    filtered_df = drop_low_quality(
        docs, DecisionList((Rule((Condition("capital_share", True, 0.5),)),))
    )
    assert sorted_rows(filtered_df.collect()) == [
        (doc_id, valid_text, "statistics", "capital_share") for doc_id in (1, 1, None)
    ]


def test_empty_or_single_class_training_data_yields_no_rules(spark):
    low_quality_rows = [(n, random_text(random.Random(n), 30 + n)) for n in range(20)]
    for rows in ([], low_quality_rows):
        assert (
            fit_quality_rules(
                create_df(spark, TEXT_SCHEMA, rows),
                text_statistics(col("text")),
                lit(False),
            ).rules
            == ()
        )
    assert (
        drop_low_quality(create_df(spark, TEXT_SCHEMA, []), DecisionList()).collect()
        == []
    )
