import math

import numpy as np
import pyarrow as pa
import pytest

from lintel.llm import search
from lintel.llm.jobs import highest_inner_products
from lintel.llm.sql import TOP_INNER_PRODUCTS_SQL
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import with_clashing_columns, write_table
from tests.support import assert_matches_sql, assert_rows, read_table_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def test_sample_and_edge_case_vectors_match_reference_sql(spark, samples, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(samples / "sf0.01", "embeddings")
    ]
    rows += [
        (1000, None),
        (1100, [1.0, None]),
        (1200, [math.nan]),
        (1300, [-math.inf]),
        (1400, []),
        (None, [9.0]),
    ]
    rows += [
        (1500, [0.0] * 64),
        (-100, [-0.0001, 7.5]),
        rows[0],
        *((2000 + n, rows[0][1]) for n in range(150)),
    ]
    input_dir = write_table(spark, tmp_path, "embeddings", rows)
    assert_matches_sql(
        highest_inner_products(spark, input_dir), TOP_INNER_PRODUCTS_SQL, input_dir
    )


@pytest.mark.parametrize(
    ("size", "largest"), [(900, 2), (900, 10**8), (60, 10**12), (4, 5), (1, 5)]
)
def test_multi_block_search_matches_brute_force(spark, size, largest):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-largest, largest, (size, 6)) // rng.integers(
        1, 1 + min(largest, 30), (size, 1)
    )
    products = np.clip(
        vectors.astype(object) @ vectors.T.astype(object), -(2**63), 2**63 - 1
    )
    expected = [
        (query_id, rank, neighbor_id, products[query_id, neighbor_id])
        for query_id in range(0, size, 3)
        for rank, neighbor_id in enumerate(
            sorted(
                set(range(size)) - {query_id}, key=lambda n: (-products[query_id, n], n)
            )[:10],
            1,
        )
    ]
    vectors_df = with_clashing_columns(
        create_local_dataframe(
            spark, enumerate(vectors.tolist()), "vec_id bigint, own array<bigint>"
        )
    )
    vectors_df = vectors_df.drop("vector").withColumnRenamed("own", "vector")
    assert_rows(
        search.top_inner_products(
            vectors_df.filter("vec_id % 3 = 0"), vectors_df, values_per_block=900
        ),
        expected,
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    compute_products = search._products
    vectors = (1000 * rng.normal(size=(20_000, 32)) * 0.6 ** np.arange(32)).astype(
        np.int64
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "vector": vectors.tolist()})
    singular_vectors = search._top_singular_vectors(vectors)
    monkeypatch.setattr(
        search,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or compute_products(*args),
    )
    search._search_block(
        search._VectorBlock(table[:100], singular_vectors),
        search._VectorBlock(table, singular_vectors),
        10,
    )
    assert sum(pair_counts) < 0.05 * 100 * len(vectors)
