import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lintel.llm.corpus import is_held_out, read_corpus
from lintel.llm.decision_lists import Condition, DecisionList, fit_decision_list
from lintel.llm.jobs import document_quality
from lintel.llm.quality import drop_low_quality
from lintel.operators.frames import create_local_dataframe
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def reference_quality_metrics(text):
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed, n_symbols = len(words) < 50 or 2 * n_repeated_words > len(words), sum(
        map(text.count, "#*$%&|<>")
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark, samples, tmp_path
):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A\t", "#😀", "\n", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(400)]
    texts += EDGE_CASE_TEXTS + [
        row["text"] for row in read_table_rows(samples / "sf0.001", "documents")
    ]
    support.write_table(spark, tmp_path, "labels", [])
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text or ""),
            not reference_quality_metrics(text or "")[-1],
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        document_quality(spark, support.write_documents(spark, tmp_path, texts)),
        expected,
    )


def test_held_out_accuracy(spark, samples):
    sample_dir = str(samples / "sf0.1")
    held_out_df = (
        document_quality(spark, sample_dir)
        .filter(is_held_out())
        .filter("NOT base_failed")
    )
    held_out_df = held_out_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x, y, z, noise = rng.random((4, 6000))
    true_labels = (x > 0.7) & (y <= 0.4) | (z > 0.9)
    model = fit_decision_list(
        np.rec.fromarrays([x, y, z], names="x,y,z")[:5000],
        (true_labels ^ (noise < 0.02))[:5000],
    )
    assert sorted(
        sorted(condition.feature for condition in rule) for rule in model.rules[:2]
    ) == [["x", "y"], ["z"]]
    held_out_df = create_local_dataframe(
        spark, zip(x[5000:], y[5000:], z[5000:]), "x double, y double, z double"
    )
    predictions = [
        rule is not None
        for (rule,) in held_out_df.select(
            model.first_match(F.struct("x", "y", "z"))
        ).collect()
    ]
    assert np.mean(predictions == true_labels[5000:]) > 0.98


def test_filter_runs_in_jvm_and_preserves_columns_and_duplicates(spark):
    model = DecisionList(((Condition("capital_share", True, 0.5),),))
    input_df = with_clashing_columns(
        documents(
            spark,
            [
                generate_text(0, 50),
                generate_text(0, 49),
                generate_text(0, 80).upper(),
                None,
            ],
        )
    )
    filtered_df = drop_low_quality(input_df.union(input_df), model)
    assert filtered_df.columns == input_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 0]
    support.assert_native_and_unshuffled(
        drop_low_quality(spark.range(3).selectExpr("string(id) AS text"), model)
    )
