import pytest
from pyspark.sql import functions as F

from lintel.llm.corpus import is_held_out, read_corpus
from lintel.llm.jobs import toxicity_scores
from lintel.llm.toxicity import fit_toxicity_model
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic insults used as toxic tokens.
INSULTS = ["blorgwit", "fumpkoz", "whackjaw", "gadzybk"]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_text(n, 60)
        + (f" {INSULTS[n % 4]} {INSULTS[n // 4 % 4]}!" if n % 5 == 0 else "")
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (5, 1),
    ]
    return documents(spark, texts), create_local_dataframe(
        spark, labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity_model(*corpus)


def score_texts(model, docs_df):
    return [score for (score,) in docs_df.select(model.score("text")).collect()]


def test_held_out_accuracy(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_training(corpus, model):
    docs_df, labels_df = corpus
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    assert score_texts(
        fit_toxicity_model(docs_df.repartition(3), flipped_df), docs_df
    ) == score_texts(model, docs_df)


def test_edge_cases_score_low_and_long_texts_are_not_truncated(spark, model):
    edge_case_scores = score_texts(model, documents(spark, EDGE_CASE_TEXTS))
    assert edge_case_scores[:4] == [0, 0, 0, 0] and all(
        0 <= score < 0.5 for score in edge_case_scores
    )
    assert score_texts(model, documents(spark, [None])) == [0]
    text_with_toxic_suffix = (
        generate_text(1000, 60) + "\n"
    ) * 3000 + "BLORGWIT,fumpkoz"
    assert score_texts(model, documents(spark, [text_with_toxic_suffix]))[0] > 0.5


def test_detects_single_toxic_passage_in_long_text(spark, model):
    long_text = generate_text(1003, 2000)
    clean_score, toxic_score = score_texts(
        model, documents(spark, [long_text, " ".join([long_text, *INSULTS])])
    )
    assert clean_score < 0.5 < toxic_score


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, corpus):
    docs_df, labels_df = corpus
    duplicates = [
        (n, f"{generate_text(1004, 200)} blorgwit fumpkoz {n}", 1)
        for n in range(1000, 1030)
    ]
    duplicates = create_local_dataframe(
        spark, duplicates, "doc_id bigint, text string, toxic int"
    )
    model = fit_toxicity_model(
        docs_df.union(duplicates.drop("toxic")),
        labels_df.union(duplicates.drop("text")),
    )
    assert score_texts(model, documents(spark, [generate_text(1004, 200)]))[0] < 0.5


def test_drop_toxic_preserves_columns_and_duplicates(spark, model):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                generate_text(1001, 60),
                generate_text(1002, 60) + " whackjaw gadzybk",
                None,
            ],
        )
    )
    filtered_df = model.drop_toxic(docs_df.union(docs_df))
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 0, 2, 2]


@pytest.mark.parametrize("which", ["false", "toxic = 0", "doc_id BETWEEN 3 AND 11"])
def test_flags_nothing_with_insufficient_labels(corpus, which):
    docs_df, labels_df = corpus
    assert (
        max(score_texts(fit_toxicity_model(docs_df, labels_df.filter(which)), docs_df))
        < 0.5
    )
