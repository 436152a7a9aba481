"""Retrieval for the assistant: embed titles and questions, then run a nearest-neighbour vector search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import normalize_name, to_ascii_digits, word_set
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.operators.joins import null_safe_join, join_back
from lintel.operators.kernels import sums_of_directions
from lintel.operators.keywords import with_keywords
from lintel.operators.ranking import top_per_group
from lintel.operators.vectors import VectorIndex, exact_search, is_valid_vector
from lintel.schemas import SEGMENT_KEY
from lintel.sources import files
from lintel.sources.inputs import read_table, table_path
from lintel.sources.warehouse import Warehouse

EMBEDDING_DIM = 64

# To be associated with a location or property type, a word must raise its probability by at least this fraction
# of the maximum possible increase.
MIN_ASSOCIATION = 0.15
# Pseudocount added to each word's document frequency to down-weight rare words.
ASSOCIATION_SMOOTHING = 2
# Weight of the word itself (associated concepts weigh at most 1). Out-of-vocabulary words get a much lower weight.
OWN_WEIGHT, STRANGER_WEIGHT = 0.15, 0.01


def _description() -> Column:
    """Concatenate a listing's title and location, since many titles omit the location."""
    return to_ascii_digits(F.concat_ws(" ", "title", "location"))


def learn_concept_weights(listings: DataFrame) -> DataFrame:
    """Learn ``word, concept, weight`` associations from co-occurrence in listings.

    A concept is the word itself, a location or a property type. For example, "flat" and its Arabic equivalent both
    map to the apartment type, and an estate name maps to its district.
    """
    concepts = F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{name}:"), normalize_name(name)) for name in SEGMENT_KEY)
        )
    )
    # Use the empty string as a wildcard word and concept to compute the marginal totals in the same pass.
    counts_df = materialise(
        with_columns_once(listings, words=word_set(_description()), concepts=concepts)
        .selectExpr(
            "explode(array_append(words, '')) AS word",
            "array_append(concepts, '') AS concepts",
        )
        .selectExpr("word", "explode(concepts) AS concept")
        .groupBy("word", "concept")
        .count()
    )
    listing_count = (
        counts_df.filter("word = '' AND concept = ''").select("count").scalar()
    )
    word_counts_df = counts_df.filter("concept = ''").selectExpr(
        "word", "count AS uses"
    )
    base_rates_df = counts_df.filter("word = ''").select(
        "concept", (F.col("count") / (listing_count + 1)).alias("base_rate")
    )
    cooccurrences_df = counts_df.filter("word != '' AND concept != ''")
    pair_stats_df = null_safe_join(
        null_safe_join(cooccurrences_df, word_counts_df, ["word"]),
        base_rates_df,
        ["concept"],
    )
    weight_expr = f"(count / (uses + {ASSOCIATION_SMOOTHING}) - base_rate) / (1 - base_rate) AS weight"
    associations_df = pair_stats_df.selectExpr("word", "concept", weight_expr).filter(
        F.col("weight") >= MIN_ASSOCIATION
    )
    return associations_df.union(
        word_counts_df.select("word", "word", F.lit(OWN_WEIGHT))
    )


def embed(texts: DataFrame, concept_weights_df: DataFrame) -> DataFrame:
    """Embed ``id, text`` rows as ``id, vector``, dropping rows with no words.

    Each concept's vector is derived from the bits of its hash. A text's embedding is the weighted sum of the
    concept vectors for its words (random indexing, Kanerva et al. 2000).
    """
    # Integer weights keep the result deterministic regardless of summation order.
    concept_template = "(xxhash64({}) AS code, int({} * 1000) AS points)"
    word_concepts_df = concept_weights_df.groupBy("word").agg(
        F.expr(
            f"collect_list({concept_template.format('concept', 'weight')}) AS senses"
        )
    )
    return (
        null_safe_join(
            texts.select("id", F.explode(word_set("text")).alias("word")),
            with_size_stats(word_concepts_df),
            ["word"],
        )
        .selectExpr(
            "id",
            f"coalesce(senses, array({concept_template.format('word', STRANGER_WEIGHT)})) AS senses",
        )
        .groupBy("id")
        .agg(F.flatten(F.collect_list("senses")).alias("senses"))
        .select(
            "id",
            F.arrow_udf(sums_of_directions, "array<float>")("senses").alias("vector"),
        )
    )


def expand_questions(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Append the targets of matching dictionary terms to each question, since titles never use Arabic place names."""
    matched_df = with_keywords(
        questions,
        F.lower("question"),
        terms.selectExpr("term AS keyword", "target"),
        "found",
    )
    return matched_df.withColumn(
        "question", F.concat_ws(" ", "question", "found.target")
    ).drop("found")


def retrieve_listings(
    questions: DataFrame, listings: DataFrame, warehouse: Warehouse, k: int = 5
) -> DataFrame:
    """Embed and index all titles, and return the ``k`` most semantically similar listings for each question."""
    titled_df = listings.filter("title IS NOT NULL")
    concept_weights_df = warehouse.table("title_meanings").overwrite(
        learn_concept_weights(titled_df)
    )

    def build_embeddings(df: DataFrame, id_col: str, text: Column) -> DataFrame:
        return materialise(
            embed(
                df.select(F.col(id_col).alias("id"), text.alias("text")),
                concept_weights_df,
            )
        )

    index = VectorIndex(warehouse.spark, warehouse.path("title_index"))
    index.build(build_embeddings(titled_df, "listing_id", _description()), k)
    queries_df = build_embeddings(questions, "question_id", to_ascii_digits("question"))
    results_df = index.search(queries_df, k, recall=0.95).toDF(
        "question_id", "rank", "listing_id", "similarity"
    )
    return join_back(
        results_df,
        listings.select("listing_id", "title", "location", "property_type", "price"),
        "listing_id",
    )


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding", EMBEDDING_DIM)
    )
    return embeddings_df.selectExpr("vec_id AS id", "embedding AS vector", "label")


def embedding_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact search for the ten stored vectors nearest to each label's centroid."""
    vectors_df = _read_valid_embeddings(spark, data_dir)
    mean_exprs = ", ".join(f"avg(vector[{dim}])" for dim in range(EMBEDDING_DIM))
    by_label = vectors_df.filter("label IS NOT NULL").groupBy(
        F.expr("bigint(label) AS id")
    )
    centroids_df = by_label.agg(F.expr(f"array({mean_exprs}) AS vector")).filter(
        is_valid_vector("vector", EMBEDDING_DIM)
    )
    results_df = exact_search(vectors_df, centroids_df, 10)
    return results_df.selectExpr(
        "int(query_id) AS query_label", "rank", "id AS vec_id", "similarity"
    )


def embedding_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist an index over all vectors, then find each vector's five approximate nearest neighbours."""
    num_neighbours = 5
    index = VectorIndex(spark, Warehouse.of(spark).path("embedding_index"))
    vectors_df = _read_valid_embeddings(spark, data_dir)
    index.build(vectors_df, num_neighbours + 1)
    neighbours_df = index.search(vectors_df, num_neighbours + 1).filter(
        "id != query_id"
    )
    ranked_df = top_per_group(
        neighbours_df, ["query_id"], num_neighbours, F.desc("similarity"), "id"
    )
    return ranked_df.toDF("vec_id", "rank", "neighbour_id", "similarity")


def listing_text_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five listings whose titles are most semantically similar to each Arabic or English question."""
    questions_df = repartition_for_parallelism(read_table(spark, data_dir, "questions"))
    if files.exists(spark, table_path(data_dir, "question_terms")):
        questions_df = expand_questions(
            questions_df, read_table(spark, data_dir, "question_terms")
        )
    return retrieve_listings(
        questions_df,
        repartition_for_parallelism(read_table(spark, data_dir, "listings")),
        Warehouse.of(spark),
    )
