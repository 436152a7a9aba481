"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output and the data directory, whose ``documents`` and
``labels`` tables are used to fit the two filters. Every stage except the last preserves its input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.llm.corpus import read_corpus, materialize
from lintel.llm.jaccard import JaccardJoin
from lintel.llm.jobs import tokenize_and_chunk
from lintel.llm.packing import pack_chunks
from lintel.llm.quality import drop_low_quality, fit_quality_rules
from lintel.llm.secret_scan import redact_secrets
from lintel.llm.toxicity import fit_toxicity_model
from lintel.session import get_scratch_folder, temporary_steps


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return drop_low_quality(
        docs,
        fit_quality_rules(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Documents with no words are kept."""
    return fit_toxicity_model(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one lowest-id row per group. Rows with no words or no id are kept."""
    return JaccardJoin(docs).one_per_component()


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker. No documents are dropped."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning one row per chunk: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``."""
    return pack_chunks(tokenize_and_chunk(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the stage outputs are retained in the scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = materialize(
                stage(spark, docs, sf_dir), get_scratch_folder(spark, name)
            )
    return docs
