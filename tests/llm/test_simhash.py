import numpy as np
import pyarrow as pa
import pytest
import xxhash

from civicspark.llm import gray_index, queries, simhash
from civicspark.llm.components import find_connected_components
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)


def reference_fingerprint(text):
    words = WORD_PATTERN.findall(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_cluster_labels(fingerprints, labels, max_distance):
    """Propagate the minimum label across all pairs within Hamming distance `max_distance` until convergence."""
    fingerprints = np.asarray(fingerprints).view(np.uint64)
    labels = np.asarray(labels)
    a, b = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    while (labels[a] != labels[b]).any():
        labels = labels.copy()
        np.minimum.at(labels, a, labels[b])
    return labels.tolist()


def make_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(pa.table({"fingerprint": fingerprints}))


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 7), (3, 4096), (0, 50), (4, 100)]
)
def test_index_components_match_brute_force(spark, max_distance, page_size):
    rng = np.random.default_rng(page_size)
    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 150, np.uint64).tolist()]
    for _ in range(1500):
        flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False)
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << int(bit) for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))

    pages = gray_index.build_pages(make_fingerprint_df(spark, fingerprints), page_size)
    roots = dict(
        collect_rows(
            find_connected_components(
                gray_index.find_spanning_edges(pages, max_distance)
            )
        )
    )
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == reference_cluster_labels(fingerprints, fingerprints, max_distance)


def test_pages_are_in_gray_code_order_and_dense_cluster_yields_few_edges(spark):
    pages = gray_index.build_pages(make_fingerprint_df(spark, np.arange(4096)), 2048)
    for (members,) in collect_rows(pages, "members"):
        assert len(members) == 2048
        assert set(np.bitwise_count(np.bitwise_xor(members[1:], members[:-1]))) == {1}
    n_close_pairs = 4096 * (12 + 66 + 220) // 2
    assert 4095 <= gray_index.find_spanning_edges(pages, 3).count() < n_close_pairs / 20


def test_most_page_pairs_are_pruned(spark):
    pages = gray_index.build_pages(
        spark.range(20_000).selectExpr("xxhash64(id) AS fingerprint"), 20
    )
    assert (
        gray_index.find_candidate_page_pairs(pages, 3).count() < 0.05 * 2 * 1000**2 / 2
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = np.random.default_rng(0).permutation(200)
    edges = pa.table(
        {
            "a": [*chain[:-1], *range(1000, 3000), 5000],
            "b": [*chain[1:], *[3000] * 2000, 5000],
        }
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 3001)
    ]
    assert (
        collect_rows(find_connected_components(spark.createDataFrame(edges)))
        == expected
    )


def test_simhash_groups_query_matches_brute_force(spark, data_dir, sample_texts):
    ids = sorted(sample_texts)
    fingerprints = np.array(
        [reference_fingerprint(sample_texts[doc_id]) for doc_id in ids], np.uint64
    )
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_cluster_labels(fingerprints, ids, 3),
        strict=True,
    )
    assert collect_rows(queries.simhash_groups(spark, data_dir)) == list(expected)


def test_assigns_a_group_to_every_edge_case_row(spark):
    groups = simhash.find_near_duplicate_groups(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "fingerprint", "root")
    )
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in collect_rows(groups)
    ]
    expected = [
        (n, reference_fingerprint(text), n if WORD_PATTERN.search(text or "") else 901)
        for n, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = random_text("original", 5000)
    duplicates = [
        (5, original.replace("a", "A")),
        (3, f"{original} and more"),
        (None, original),
        (3, original),
    ]
    docs = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS + duplicates), "fingerprint", "leads", "rank"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_colliding_columns_preserved(deduplicated_df, "fingerprint", "leads", "rank")
    assert [n for n, in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        3,
        901,
        *range(904, 911),
        910,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            simhash.find_near_duplicate_groups(documents(spark, [])), "component_id"
        )
        == []
    )
