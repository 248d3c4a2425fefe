"""Test that the grid order join matches a brute-force comparison and prunes distant blocks."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import compute_component_ids, with_conflicting_columns
from tests.support.compare import assert_same_rows
from triagekit.llm import embeddings
from triagekit.llm.embeddings import BLOCK_VALUES, embedding_groups, rows_per_block
from triagekit.llm.queries import embedding_near_duplicates


def table(spark, rows, element_type: str = "float"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_groups(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (row, int(is_similar[row].sum()) - 1, component_ids[row])
        for row in range(len(vectors))
    ]


def generate_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate loose clusters (cosines around 0.9), a tight cluster with a third of the rows, and duplicates."""
    rng = np.random.default_rng(dimensions)
    loose = np.repeat(rng.normal(size=(100, dimensions)), 8, axis=0) + rng.normal(
        0, 0.33, (800, dimensions)
    )
    tight = rng.normal(size=dimensions) + rng.normal(0, 0.05, (450, dimensions))
    return rng.permutation(
        np.concatenate([loose, tight, loose[:50], loose[:50] * 3])
    ).astype(np.float32)


@pytest.mark.parametrize("block_rows", [150, 700])
def test_groups_match_brute_force(spark, block_rows):
    vectors = generate_clustered_vectors(24)
    groups_df = embedding_groups(
        table(spark, enumerate(vectors.tolist())),
        block_rows=block_rows,
        axis_sample=100,
    )
    assert_same_rows(groups_df, brute_force_groups(vectors, 0.9))


def test_prunes_distant_blocks_without_missing_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    block_pair_counts = []
    vectors = (rng.normal(size=(2400, 3)) @ rng.normal(size=(3, 32))).astype(np.float32)
    join_blocks = embeddings._join_blocks

    def spy_join_blocks(sorted_df, pairs_df, *args):
        block_pair_counts.append(pairs_df.count())
        return join_blocks(sorted_df, pairs_df, *args)

    monkeypatch.setattr(embeddings, "_join_blocks", spy_join_blocks)
    groups_df = embedding_groups(
        table(spark, enumerate(vectors.tolist())), 0.998, block_rows=40
    )
    assert_same_rows(groups_df, brute_force_groups(vectors, 0.998))
    assert block_pair_counts[0] < (60 * 61 / 2) / 4


def test_block_size_scales_with_row_count_up_to_task_limit():
    assert rows_per_block(100, 64, cores=4) == 4096
    assert rows_per_block(100_000, 64, cores=4) == 25_000
    assert rows_per_block(1_000_000, 64, cores=400) == 25_000
    for dimensions in (64, 4096):
        assert (
            rows_per_block(10**10, dimensions, cores=400) * dimensions == BLOCK_VALUES
        )


def test_groups_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (None, [1.0, 0.0]),
        (5, [1e300, 1e299]),
        (7, [1e-300, 0.0]),
        (7, [1e-300, 0.0]),
        (8, [-1.0, 0.0]),
        (9, [1.0, 0.0, 0.0]),
        (None, [2.0]),
    ]
    expected = [(vec_id, 0, vec_id) for vec_id in range(100, 112)]
    expected += [
        (None, 3, 5),
        (5, 3, 5),
        (7, 3, 5),
        (7, 3, 5),
        (8, 0, 8),
        (9, 0, 9),
        (None, 0, None),
    ]
    assert_same_rows(
        embedding_groups(with_conflicting_columns(table(spark, rows, "double"))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [])).count() == 0


def test_keeps_lowest_id_per_group(spark, tmp_path):
    vectors = generate_clustered_vectors(64)
    table(spark, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = [(*row, row[0] == row[2]) for row in brute_force_groups(vectors, 0.9)]
    assert_same_rows(embedding_near_duplicates(spark, str(tmp_path)), expected)
