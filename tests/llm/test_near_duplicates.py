import random
from itertools import combinations, islice

import pytest
from pyspark.sql import functions as F

from estatemirror.llm import near_duplicates, set_join
from estatemirror.llm.near_duplicates import SimilarityConfig
from estatemirror.llm.runtime import prepare
from estatemirror.storage.scratch import materialize
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    )


def linked_pairs(sets: list, percent: int = 80) -> set[tuple[int, int]]:
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
    }


def find_connected_components(num_nodes: int, pairs) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in pairs:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def generate_near_duplicate_texts() -> list[str]:
    """Generate clusters of texts by applying successive random edits. Some clusters share a common passage."""
    rng = random.Random(1)
    texts = []
    passage = generate_text(0, 40).split()
    for cluster_id, size in enumerate(
        [1, 4, 5, 8, 9, 12, 20, 40, 60, 90, 150, 300] * 2, 1
    ):
        words = generate_text(cluster_id, size).split() + (
            passage if cluster_id % 3 == 0 else []
        )
        for _ in range(10):
            texts.append(rng.choice([" ", "\n\t"]).join(words))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words = (
                words[:pos]
                + [f"W{rng.randrange(3)}"] * rng.randrange(3)
                + words[pos + rng.randrange(2) :]
            )
    rng.shuffle(texts)
    return texts


def materialize_token_sets(spark, sets):
    prepare(spark)
    rows = [(set_id, sorted(tokens), len(tokens)) for set_id, tokens in enumerate(sets)]
    return materialize(
        spark.createDataFrame(rows, "id bigint, tokens array<bigint>, size bigint")
    )


def test_duplicate_groups_match_all_pairs_reference(spark):
    edge_case_duplicates = [
        (908, LONG_TEXT[:-9000]),
        (None, "ONE"),
        (909, "One id with a first text"),
    ]
    rows = [
        *enumerate(generate_near_duplicate_texts()),
        *EDGE_CASE_ROWS,
        *edge_case_duplicates,
    ]
    sets = [shingles(text) for _, text in rows]
    groups = find_connected_components(len(rows), linked_pairs(sets))
    min_doc_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "document", "size", "id", "component_id"
    )
    assert_same_rows(
        near_duplicates.find_duplicate_groups(df),
        zip([doc_id for doc_id, _ in rows], map(len, sets), min_doc_ids),
    )


def test_edges_and_members_cover_all_similar_pairs(spark):
    texts = generate_near_duplicate_texts()
    sets = [shingles(text, 2) for text in texts]
    canonical_ids = [
        sets.index(tokens) if tokens else i for i, tokens in enumerate(sets)
    ]
    df = documents(spark, list(enumerate(texts)))
    edges_df, members_df = near_duplicates.find_duplicate_pairs(
        df, SimilarityConfig(width=2, percent=70)
    )
    assert_same_rows(members_df, enumerate(canonical_ids))
    assert_same_rows(
        edges_df,
        [
            (a, b)
            for a, b in linked_pairs(sets, 70)
            if canonical_ids[a] == a and canonical_ids[b] == b
        ],
    )


@pytest.mark.parametrize(
    ("percent", "boundary"), [(80, 1), (80, 9), (80, 128), (40, 6)]
)
def test_similar_pairs_are_independent_of_boundary(spark, percent, boundary):
    rng = random.Random(2)
    sets = [frozenset(rng.sample(range(16), rng.randint(1, 14))) for _ in range(250)]
    edges_df = set_join.find_similar_pairs(
        materialize_token_sets(spark, sets), len(sets), percent, boundary
    )
    assert_same_rows(edges_df, linked_pairs(sets, percent))


def test_boundary_increases_with_posting_list_length(spark):
    prefixes_df = spark.range(5, 100).selectExpr("id AS size", "int(id div 5) AS spare")

    def compute_boundary(posting_list_length: int) -> int:
        prefix = F.expr(
            f"array_repeat(struct({posting_list_length}L AS listed), spare + 2)"
        )
        return set_join.choose_boundary(
            prefixes_df.withColumn("prefix", prefix), 10**6, 80
        )

    assert 5 < compute_boundary(2) < compute_boundary(8) < compute_boundary(100)


def test_spanning_mode_connects_large_group_without_emitting_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(set_join, "TILE_SETS", 150)
    rng = random.Random(3)
    sets = [frozenset(rng.sample(range(40), rng.randint(24, 39))) for _ in range(700)]
    edges = set_join.find_similar_pairs(
        materialize_token_sets(spark, sets), len(sets), 80, spanning=True
    ).collect()
    all_pairs = linked_pairs(sets)
    assert set(map(tuple, edges)) <= all_pairs and len(edges) < len(all_pairs) / 5
    assert find_connected_components(len(sets), edges) == find_connected_components(
        len(sets), all_pairs
    )


def test_excerpts_do_not_cause_quadratic_join_of_near_duplicates_or_templates(
    spark, monkeypatch
):
    rng = random.Random(4)
    unique_tokens = iter(range(1000, 10**6))
    near_duplicate_sets = [
        {*rng.sample(range(100), 96), *islice(unique_tokens, 4)} for _ in range(300)
    ]
    shared_template_sets = [
        {*range(100, 185), *islice(unique_tokens, 15)} for _ in range(300)
    ]
    excerpts = [
        set(range(start, start + size))
        for size in (5, 50)
        for start in range(0, 185, size)
    ]
    sets = [*near_duplicate_sets, *shared_template_sets, *excerpts]
    open_counts = []
    original_tile_links = set_join._tile_links

    def spy_tile_links(members_df, *args):
        open_counts.append(members_df.where("open").count())
        return original_tile_links(members_df, *args)

    monkeypatch.setattr(set_join, "_tile_links", spy_tile_links)
    edges = set_join.find_similar_pairs(
        materialize_token_sets(spark, sets), len(sets), 80, boundary=1, spanning=True
    ).collect()
    assert find_connected_components(len(sets), edges) == find_connected_components(
        len(sets), linked_pairs(sets)
    )
    assert open_counts == [0]


def test_templated_sets_collapse_to_one_join_row_per_template(spark, monkeypatch):
    unique_tokens = iter(range(1000, 10**6))
    input_counts = []
    original_signatures = set_join._signatures
    # Covers three cases: sets from one template are similar, connected only via another template, or isolated.
    templates = [
        (range(95), 5),
        (range(88), 12),
        (range(90), 4),
        (range(10, 96), 14),
        (range(200, 285), 15),
    ]
    sets = [
        {*shared_tokens, *islice(unique_tokens, num_unique)}
        for _ in range(120)
        for shared_tokens, num_unique in templates
    ]

    def spy_signatures(prefixes_df, *args):
        input_counts.append(prefixes_df.count())
        return original_signatures(prefixes_df, *args)

    monkeypatch.setattr(set_join, "_signatures", spy_signatures)
    edges = set_join.find_similar_pairs(
        materialize_token_sets(spark, sets), len(sets), 80, spanning=True
    ).collect()
    all_pairs = linked_pairs(sets)
    groups = find_connected_components(len(sets), edges)
    assert set(map(tuple, edges)) <= all_pairs and groups == find_connected_components(
        len(sets), all_pairs
    )
    assert (1, 6) not in all_pairs and 6 in groups[1] and groups[4] == {4}
    assert input_counts == [len(templates)]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(5, 100)
    rows = [(3, text), (2, f"{text} more"), (None, text), *EDGE_CASE_ROWS]
    df = with_conflicting_columns(documents(spark, rows), "document", "row", "leads")
    deduplicated_df = near_duplicates.deduplicate_documents(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, f"{text} more"), *dict.fromkeys(EDGE_CASE_ROWS)],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_duplicate_groups(documents(spark, [])).collect() == []
