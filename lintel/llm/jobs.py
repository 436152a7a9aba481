"""Jobs that run each corpus operator on a full table and return a compact result for comparing runs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm import packing, pii, quality, secret_scan, warc
from lintel.llm.batches import to_binary_array, mapped, lengths_to_offsets
from lintel.llm.bpe import ByteLevelBpe, read_ranks
from lintel.llm.corpus import (
    add_column,
    add_struct_fields,
    is_held_out,
    read_corpus,
    materialize,
    resolve_tokenizer_path,
)
from lintel.llm.jaccard import JaccardJoin
from lintel.llm.licenses import fit_license_model
from lintel.llm.search import quantise_embeddings, top_inner_products
from lintel.llm.tokens import ID_TYPE, encode_token_ids
from lintel.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from lintel.session import get_scratch_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
QUERY_SAMPLE_INTERVAL = 100


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = ByteLevelBpe(
        spark, read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    )
    return add_column(read_corpus(spark, data_dir), "ids", codec.encode("text")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(mapped(F.col("ids"), "binary", lambda: _ids_to_binary), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    documents = read_corpus(spark, data_dir)
    model = fit_toxicity_model(documents, read_corpus(spark, data_dir, "labels"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = add_column(documents, "score", model.score("text"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document and count its addresses, card numbers and phone numbers."""
    candidates = materialize(
        read_corpus(spark, data_dir).select(
            "doc_id", pii.candidates("text").alias("candidates")
        )
    )
    return _build_span_report(
        add_column(
            candidates,
            "spans",
            pii.fit_pii_model(candidates).spans(F.col("candidates")),
        ),
        pii.BASE_KINDS,
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document and count its assignments, access keys and long hexadecimal strings."""
    spans_df = add_column(
        read_corpus(spark, data_dir), "spans", secret_scan.find_secret_spans("text")
    )
    return _build_span_report(spans_df, secret_scan.BASE_KINDS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of duplicates and near-duplicates."""
    return JaccardJoin(read_corpus(spark, data_dir)).components()


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new folder (in scratch by default) and summarize the records read back."""
    folder = folder or get_scratch_folder(spark, "warc")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), folder)
    read_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "error", "offset", "path")
    )
    page_id = F.col("headers")[warc.PAGE_ID_HEADER.lower()].cast("bigint")
    link_headers = F.map_filter(
        "headers", lambda name, _: name.isin(*warc.LINK_HEADERS)
    )
    records = materialize(
        warc.read_warc(spark, folder).select(
            page_id.alias("page_id"),
            page_id.alias("holder"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            F.when(F.isnull("error"), link_headers)
            .otherwise(read_error)
            .alias("headers"),
        )
    )
    return warc.resolve_revisits(
        records, ["holder", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "headers['warc-type'] AS record_type",
        "if(headers['warc-type'] = 'revisit', holder, NULL) AS refers_to",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence family and the paragraphs containing its notices."""
    return (
        fit_license_model(spark)
        .scan(read_corpus(spark, data_dir))
        .select("doc_id", "license", "families", "notices")
    )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, append the end-of-document token and split it into chunks that fit in a sequence."""
    ids = encode_token_ids(
        documents.sparkSession,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        "text",
    )
    return packing.chunk_documents(documents, ids, END_OF_DOCUMENT)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning each chunk's position and a checksum of its ids."""
    chunks = tokenize_and_chunk(read_corpus(spark, data_dir), tokenizer_dir)
    return packing.pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether it is kept, and any rule that rejects it."""
    documents = read_corpus(spark, data_dir)
    rules = quality.fit_quality_rules(documents, read_corpus(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = add_struct_fields(documents, quality.assess_quality("text", rules))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by integer inner product for every hundredth embedding, excluding itself."""
    vectors = quantise_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def _ids_to_binary(ids: pa.Array) -> pa.Array:
    return to_binary_array(
        ids.flatten().to_numpy().astype(ID_TYPE),
        lengths_to_offsets(pc.list_value_length(ids).to_numpy()),
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
