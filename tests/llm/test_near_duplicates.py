"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_documents_df,
    split_words,
)
from wiredesk.llm.kernels.arrays import rebatch_by_key
from wiredesk.llm.kernels.shingles import compute_minhash_tokens, shingle_sets
from wiredesk.llm.near_duplicates import (
    ChosenPathConfig,
    _Forest,
    drop_near_duplicates,
    near_duplicate_components,
)
from wiredesk.llm.queries import near_duplicate_groups


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicates(texts):
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles_by_id.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    for doc_id, group in groups.items():
        assignment = {"component_id": min(group), "kept": doc_id == min(group)}
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles_by_id[doc_id]),
            **assignment,
        }


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(f"{seed}/{index}", 1)
    return " ".join(words)


def test_query_matches_brute_force_reference(spark, corpus_dir, documents):
    expected = list(
        reference_near_duplicates({row["doc_id"]: row["text"] for row in documents})
    )
    assert not all(row["kept"] for row in expected)
    assert_rows(near_duplicate_groups(spark, corpus_dir), expected)


def test_handles_threshold_pairs_transitive_matches_and_short_texts(spark):
    at_threshold = [
        generate_text(seed, size) for seed in range(150) for size in (84, 64)
    ]
    below_threshold = [
        generate_text(-seed, size) for seed in range(1, 50) for size in (84, 63)
    ]
    chain = [
        " ".join(generate_text("chain", 500).split()[i : i + 100])
        for i in range(0, 400, 10)
    ]
    short_texts = [
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "x " * 5,
        "x " * 9,
        "",
        "",
        None,
        None,
        " ",
    ]
    texts = at_threshold + below_threshold + chain + short_texts
    random.Random(0).shuffle(texts)
    expected = list(reference_near_duplicates(dict(enumerate(texts))))
    assert sum(not row["kept"] for row in expected) == 150 + 39 + 2
    assert_rows(near_duplicate_components(create_documents_df(spark, texts)), expected)


def test_branches_oversized_nodes_and_tiles_the_rest(spark):
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    duplicates = [base] * 200 + [
        apply_random_edits(base, 1, seed) for seed in range(150)
    ]
    borderline_texts = [
        apply_random_edits(base, 4 + seed % 3, -seed) for seed in range(1, 80)
    ]
    borderline_texts += [
        apply_random_edits(text, 2, text) for text in borderline_texts[:40]
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 8 + seed % 20)}" for seed in range(120)
    ]
    texts = borderline_texts + duplicates + shared_prefix_texts
    with patch.object(
        _Forest, "_branch", autospec=True, side_effect=_Forest._branch
    ) as branch_spy:
        config = ChosenPathConfig(leaf_size=16, block_shingles=30_000, max_depth=3)
        result = near_duplicate_components(create_documents_df(spark, texts), config)
    assert branch_spy.call_count == 2
    assert_rows(result, reference_near_duplicates(dict(enumerate(texts))))


def test_drop_near_duplicates_preserves_columns_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    documents_df = create_documents_df(
        spark,
        [text, text, apply_random_edits(text, 1, 0), text, text],
        [1, 1, 2, 3, None],
    )
    rows = collect_rows(drop_near_duplicates(documents_df).orderBy("doc_id"))
    assert [row["doc_id"] for row in rows] == [None, 1, 1]
    assert preserves_conflicting_columns(rows)


def test_minhash_match_rate_and_independence_satisfy_recall_assumptions():
    texts = pa.array(
        [generate_text(seed, size) for seed in range(400) for size in (84, 64)]
    )
    tokens = compute_minhash_tokens(shingle_sets(texts, 5), 256, seed=0)
    match_counts = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(256 * 0.75, abs=1.5)
    assert match_counts.std() == pytest.approx(np.sqrt(256 * 0.75 * 0.25), rel=0.15)
    assert match_counts.min() >= ChosenPathConfig().min_equal_tokens


def test_higher_recall_requires_more_trees():
    assert 1 < ChosenPathConfig(recall=0.9).trees < ChosenPathConfig().trees
    assert ChosenPathConfig(percent=100).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_rebatch_by_key_merges_tile_split_across_batches():
    batches = [
        pa.record_batch({"tile": tiles}) for tiles in ([1, 2], [2], [2, 3, 4], [5, 5])
    ]
    runs = [
        rows["tile"][run].to_pylist()
        for rows, key_runs in rebatch_by_key(batches, "tile")
        for run in key_runs
    ]
    assert runs == [[1], [2, 2, 2], [3], [4], [5, 5]]
