import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from panelcast.llm import jaccard_join
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.helpers import assert_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)


def make_shingles(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    overlaps = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(sets)), 2)
    )
    scored_pairs = (
        (i, j, Fraction(n, len(sets[i]) + len(sets[j]) - n))
        for i, j, n in overlaps
        if n
    )
    return [pair for pair in scored_pairs if pair[2] >= Fraction(str(threshold))]


def brute_force_components(rows, width, threshold):
    sets = [make_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j, _ in brute_force_similar_pairs(sets, threshold):
        merged = components[i] | components[j]
        for member in merged:
            components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    ]


def make_near_duplicates(rng):
    """Generate rows with variants of one text, a chain of successive edits, truncated copies and very short texts."""
    base_text = random_text(rng, 160)
    texts = [random_text(rng, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(120)]
    texts += [" ".join(base_text.split()[:n]) for n in range(100, 160, 7)]
    texts += [random_text(rng, rng.randint(1, 14), "a") for _ in range(60)] + [
        "A\tb",
        "a B",
        "b a",
        texts[3].upper(),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, base_text), *edge_case_rows(rng, 3000)]


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.5)])
def test_components_and_pairs_match_brute_force(spark, width, threshold):
    rows = make_near_duplicates(random.Random(width))
    join = JaccardJoin(documents(spark, rows), width, threshold, block_bytes=30_000)
    assert_rows(join.components(), brute_force_components(rows, width, threshold))

    texts = dict(rows)
    shingles_by_set_id = {
        row.set_id: make_shingles(texts[row.doc_id], width)
        for row in join.members().dropna().collect()
    }
    sets = list({make_shingles(text, width) for _, text in rows})
    actual = [
        (frozenset([shingles_by_set_id[a], shingles_by_set_id[b]]), similarity)
        for a, b, similarity in join.pairs().collect()
    ]
    assert len(actual) == len(dict(actual))
    assert dict(actual) == {
        frozenset([sets[i], sets[j]]): float(similarity)
        for i, j, similarity in brute_force_similar_pairs(sets, threshold)
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    docs = documents(spark, [*rows, (4, "x"), (4, "x"), (5, ""), (6, "")])
    assert_rows(drop_near_duplicates(docs), docs.where("doc_id != 2").distinct())


def test_near_duplicates_need_about_one_verification_each(spark, monkeypatch):
    """The most common prefix belongs to the concatenation of both base texts, which matches no variant of either."""
    rng = random.Random(5)
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def spy_verify(join, pairs):
        verified_pairs.extend(map(frozenset, pairs.collect()))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    base_texts = random_text(rng, 200), random_text(rng, 200)
    rows = [
        *((i, apply_random_edits(rng, base_texts[i % 2], 2)) for i in range(600)),
        (600, " ".join(base_texts)),
    ]
    assert {
        row.component_id
        for row in JaccardJoin(documents(spark, rows)).components().collect()
    } == {0, 1, 600}
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * 600


def test_templated_pages_are_joined_in_many_small_tiles(spark, monkeypatch):
    """Each text replaces three words of a shared 170-word template, leaving most pairs just below the threshold."""
    rng = random.Random(6)
    tile_sizes = []
    original_tile_join = jaccard_join.meet_in_tiles

    def spy_tile_join(entries):
        tile_sizes.extend(
            original_tile_join(entries)
            .groupBy("shingle", "probe_tile", "tile")
            .count()
            .toPandas()["count"]
        )
        return original_tile_join(entries)

    monkeypatch.setattr(jaccard_join, "TILE_ENTRIES", 20)
    monkeypatch.setattr(jaccard_join, "meet_in_tiles", spy_tile_join)
    edits = [(i, rng.sample(range(170), 3)) for i in range(500)]
    rows = [
        (
            i,
            " ".join(
                f"own{i}" if pos in edited_positions else f"w{pos}"
                for pos in range(170)
            ),
        )
        for i, edited_positions in edits
    ]
    assert_rows(
        JaccardJoin(documents(spark, rows), 4, 0.85).components(),
        brute_force_components(rows, 4, 0.85),
    )
    assert sum(tile_sizes) > 20_000 and max(tile_sizes) < 40 * 40


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_connected_components_of_long_path_star_and_self_loop(table):
    """The path needs enough iterations to expose any overhead that compounds from one iteration to the next."""
    path = random.Random(3).sample(range(1000, 41_000), 40_000)
    edges = [
        *pairwise(path),
        *[(500, leaf) for leaf in range(200, 230)],
        (500, 200),
        (700, 700),
    ]
    expected = [(node, 1000) for node in range(1001, 41_000)] + [
        (node, 200) for node in [*range(201, 230), 500]
    ]
    assert_rows(connected_components(table("a long, b long", *edges)), expected)
