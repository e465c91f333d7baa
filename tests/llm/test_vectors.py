import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderloom.llm import embedding_dedup, neighbours, queries
from orderloom.llm.binary_codes import Quantiser, learn_rotation
from orderloom.llm.vectors import Vectors, normalize_rows
from tests.llm.support import sample_rows, reference_connected_components
from tests.support import sample_dir

SCHEMA = "vec_id long, embedding array<double>"
NAN, INF = float("nan"), float("inf")
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [1.0, INF],
    [-INF, 1.0],
    [1.0] * 3,
]


def create_embeddings_df(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)


def generate_clustered_vectors(n, dimension, n_centres, noise):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(n_centres, dimension))
    return centres[rng.integers(n_centres, size=n)] + noise * rng.normal(
        size=(n, dimension)
    )


def neighbour_recall(results, matrix, k):
    """Assert that ranks and scores are correct, and return the mean recall@k."""
    recalls = []
    for query_id in range(0, len(matrix), 20):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        exact_ranking = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        matches = sorted(row[1:] for row in results if row.query_id == query_id)
        ids = [n for n in exact_ranking if n in {vec_id for _, vec_id, _ in matches}]
        assert (
            matches == [(rank, n, scores[n]) for rank, n in enumerate(ids, 1)]
            and len(matches) == k
        )
        recalls.append(len(set(ids) & set(exact_ranking[:k])) / k)
    return np.mean(recalls)


def test_neighbour_recall_on_sample_vectors(spark):
    matrix = np.array([row["embedding"] for row in sample_rows("embeddings", "sf0.1")])
    results = queries.nearest_vectors(spark, sample_dir("sf0.1")).collect()
    assert neighbour_recall(results, matrix, 20) >= 0.9


def test_neighbour_recall_with_varying_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_NUMBERS", 16 * 200)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 30)
    monkeypatch.setattr(neighbours, "MOST_CANDIDATES", 100)
    matrix = (
        generate_clustered_vectors(1500, 16, 30, 0.3)
        * np.linspace(0.5, 2, 1500)[:, None]
    )
    matrix[::3] = matrix[-1]
    df = create_embeddings_df(spark, matrix)
    queries_df = df.filter("vec_id % 20 = 0")
    result_df = neighbours.nearest_neighbours(
        df, queries_df, 10, sample_size=600, calibration_queries=40
    )
    assert neighbour_recall(result_df.collect(), matrix, 10) >= 0.9


def test_calibration_probes_few_leaves_and_more_for_higher_recall(spark):
    vectors = Vectors.usable(
        create_embeddings_df(
            spark, normalize_rows(generate_clustered_vectors(4000, 16, 40, 0.3))
        ),
        None,
    )
    index = neighbours.TreeIndex.build(vectors, sample_size=2000, branching=8)
    low, high = (index.calibrate(vectors, 10, recall, 100) for recall in (0.5, 0.95))
    assert index.leaf_sizes.sum() == 4000 and high.recall >= 0.95
    assert low.visits < high.visits < np.count_nonzero(index.leaf_sizes) / 10


def test_each_cell_is_replicated_once_per_query_block(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    vectors_df = spark.range(3).selectExpr("id AS vec_id", "id AS cell")
    probes_df = spark.range(1010).selectExpr("id AS vec_id", "id DIV 1000 AS cell")
    vectors_df, probes_df = neighbours.assign_query_blocks(
        vectors_df, probes_df, str(tmp_path)
    )
    cell_blocks = sorted(vectors_df.select("cell", "block").collect())
    assert cell_blocks == [*((0, block) for block in range(10)), (1, 0)]
    probe_counts = sorted(probes_df.groupBy("cell", "block").count().collect())
    assert [row[:2] for row in probe_counts] == cell_blocks
    assert (
        sum(row[2] for row in probe_counts) == 1010
        and max(row[2] for row in probe_counts) < 150
    )


def test_duplicate_candidates_are_pruned_without_losing_recall(spark):
    matrix = np.array([[3.0, 1.0]] * 500 + [[-1.0, 2.0]] * 100)
    df = create_embeddings_df(spark, matrix)
    index = neighbours.TreeIndex.build(Vectors.usable(df, None), sample_size=100)
    assert (index.leaf_sizes.sum(), index.contenders(5).leaf_sizes.sum()) == (600, 12)
    result_df = neighbours.nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5)
    assert neighbour_recall(result_df.collect(), matrix, 5) == 1


def test_nearest_neighbours_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(INVALID_EMBEDDINGS, 10)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"leaf": lit("x"), "rank": lit(7)}
    )
    result_df = neighbours.nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_matches(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert neighbours.nearest_neighbours(df, df).isEmpty()
    assert embedding_dedup.cluster_similar_embeddings(df).collect() == [
        (1, 0, 1, True) for _ in rows
    ]


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    rotated = points @ [rotation, *np.linalg.qr(rng.normal(size=(100, 16, 16))).Q]
    learned_error, *baseline_errors = ((np.sign(rotated) - rotated) ** 2).sum(
        axis=(1, 2)
    )
    assert learned_error < min(baseline_errors)
    codes = Quantiser.fit(points + 2, rng).encode(points + 2)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.1
    )


def test_near_duplicate_clusters_approximate_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    matrix = np.vstack(
        [
            generate_clustered_vectors(900, 32, 300, 0.22),
            generate_clustered_vectors(450, 32, 1, 0.05),
        ]
    )
    matrix[::50] = matrix[-1]
    matrix *= np.resize([1, 1, 1e3, 1e-3], len(matrix))[:, None]
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    true_components = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = create_embeddings_df(spark, matrix)
    clusters_df = embedding_dedup.cluster_similar_embeddings(df)
    results = sorted(clusters_df.collect())
    counts = np.array([row.n_links for row in results])
    true_counts = adjacency.sum(axis=1)
    sparse = true_counts < 100
    assert (counts <= true_counts).all() and (
        counts[~sparse] == true_counts[~sparse]
    ).all()
    assert counts[sparse].sum() >= 0.98 * true_counts[sparse].sum() > 500
    assert (
        np.mean([row.component_id == true_components[row.vec_id] for row in results])
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)
    assert 0.99 <= embedding_dedup.link_recall(df, clusters_df) <= 1


def test_clustering_handles_edge_case_rows(spark):
    rotated_rows = [
        (n, [np.cos(0.3 * n).item(), np.sin(0.3 * n).item()]) for n in range(3)
    ]
    rows = [
        *rotated_rows,
        rotated_rows[2],
        (3, [1e300, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame([*rows, *enumerate(INVALID_EMBEDDINGS * 2, 10)], SCHEMA)
    result_df = embedding_dedup.cluster_similar_embeddings(
        df.selectExpr("*", "0 AS kept", "1 AS code")
    )
    expected_cluster = [
        (0, 2, 0, True),
        (1, 3, 0, False),
        (2, 1, 0, False),
        (3, 2, 0, False),
    ]
    assert sorted(result_df.collect()) == expected_cluster + [
        (n, 0, n, True) for n in (4, *range(10, 26))
    ]
