"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from bizlens.llm import shingle_join
from bizlens.llm.components import connected_components
from bizlens.llm.shingle_join import drop_near_duplicates, find_near_duplicates, link_sets
from bizlens.llm.tables import group_arrow


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(texts):
    sets, least = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = {k: new if v == old else v for k, v in least.items()}
    return {k: (len(sets[k]), least[k]) for k in texts}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.random()}"
    return " ".join(words)


@pytest.mark.parametrize("tile", [2048, 16])
def test_equals_all_pairs(make_docs, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    pick, texts = random.Random(2), {}
    for group in range(12):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.randint(3, 150))]
        for _ in range(pick.choice([1, 2, 5, 40])):
            texts[len(texts)] = edited(pick, base, pick.randint(0, 4))
    passage = " ".join(f"p{k}" for k in range(40))
    texts |= {len(texts) + k: f"{passage} own{k} a{k} b{k}" for k in range(60)}
    found = find_near_duplicates(make_docs(*texts.items()).repartition(4))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == by_all_pairs(texts)


@pytest.fixture
def compared(monkeypatch):
    """Sizes of the groups in which sets are compared, each time it happens."""
    sizes = []

    def group(rows, key, *others):
        sizes.append([r["count"] for r in rows.groupBy(key).count().collect()])
        return group_arrow(rows, key, *others)

    monkeypatch.setattr(shingle_join, "TILE", 16)
    monkeypatch.setattr(shingle_join, "group_arrow", group)
    return sizes


def test_a_circle_around_its_hub_is_compared_once(spark, compared):
    sets = spark.range(600).selectExpr("id AS node", "10L AS n", "sequence(1L, 9L) AS shingles")
    assert link_sets(sets).select("a").distinct().count() == 599
    assert compared == [[]]


def test_large_groups_are_compared_in_bounded_parts(spark, compared):
    # All sets share their first two shingles; each has seven more of one of four kinds, the hub's or another.
    sets = spark.range(600).selectExpr("id AS node", "10L AS n", "id % 4 AS kind").selectExpr(
        "node", "n", "concat(array(1L, 2L), sequence(100 * kind + 10, 100 * kind + 16)) AS shingles")
    components = connected_components(link_sets(sets)).collect()
    assert {r.node: r.component for r in components} == {k: k % 4 for k in range(600)}
    assert 0 < max(compared[0]) <= 5 * 16


def test_odd_rows(make_docs, odd_docs):
    found = find_near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.component_id == r.doc_id for r in found)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id} == {1: 0, 2: 0, 3: 1, 4: 29_996, 5: 0, 6: 1}
    assert find_near_duplicates(make_docs()).count() == 0


def test_one_of_each_group_stays(make_docs):
    docs = make_docs((4, "a b c"), (2, "A  b\nc"), (3, "a b c d"), (None, "a b c"), (9, None))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 9, None}


def test_a_repeated_identifier_loses_only_its_copies(make_docs):
    kept = drop_near_duplicates(make_docs((1, "a b c"), (2, "A b c"), (2, "no copy of it"), (2, None)))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "a b c"), (2, "no copy of it"), (2, None)}


def test_components_of_long_chains(spark):
    pick = random.Random(0)
    chain = pick.sample(range(1000), 200)
    links = [(a, b) for a, b in zip(chain, chain[1:])] + [(2000, 2001), (2001, 2000), (5000, 5000)]
    pick.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: min(chain) for k in chain} | {2000: 2000, 2001: 2000}
    assert len(found) == 202
