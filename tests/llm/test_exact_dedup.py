"""Exact deduplication against groups worked out by hand and in plain Python."""

import hashlib
import random
import string

from bizlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, merge_runs, _digests

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_groups_keep_the_largest_id(make_docs):
    found = {r.doc_id: r for r in find_exact_duplicates(
        make_docs((1, "Same"), (7, "same"), (3, "SAME"), (2, "É"), (4, "é"))).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (7, 3, False), 3: (7, 3, False), 7: (7, 3, True), 2: (2, 1, True), 4: (4, 1, True)}
    assert found[1].text_sha256 == hashlib.sha256(b"same").hexdigest()


def test_equals_plain_grouping(make_docs):
    pick = random.Random(6)
    texts = {k: pick.choice([None, "", *"aAbBÉé", "a ", f"own {k}"]) for k in range(400)}
    groups = {}
    for k, text in texts.items():
        groups.setdefault((text or "").translate(LOWER), []).append(k)
    found = find_exact_duplicates(make_docs(*texts.items()).repartition(7)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found) == sorted(
        (k, max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for k in ids)


def test_odd_rows(odd_docs):
    found = find_exact_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    empty = [r for r in found if r.text_sha256 == hashlib.sha256(b"").hexdigest()]
    assert {r.keep_id for r in empty} == {2} and sum(r.kept for r in empty) == 1 and len(empty) == 3
    assert sum(r.kept for r in found if r.doc_id == 3) == 1


def test_smallest_can_stay(make_docs):
    found = find_exact_duplicates(make_docs((5, "a"), (2, "a"), (None, "a")), keep="smallest").collect()
    assert {r.keep_id for r in found} == {2}


def test_any_fan_in_gives_the_same_groups(make_docs):
    docs = make_docs(*[(k, f"text {k % 7}") for k in range(200)]).repartition(9)
    digests = _digests(docs, "doc_id", "text").persist()
    merged = [rows(merge_runs(digests, 9, fan_in=n).drop("keep_row")) for n in (2, 3, 64)]
    assert merged[0] == merged[1] == merged[2] and len(merged[0]) == 7
    assert {r[2] for r in merged[0]} == set(range(193, 200))


def test_a_few_partitions_merge_in_several_rounds(make_docs, capsys):
    docs = make_docs(*[(k, f"text {k % 3}") for k in range(90)]).repartition(9)
    merge_runs(_digests(docs, "doc_id", "text"), 9).explain()
    plan = capsys.readouterr().out.split("Final Plan")[0]
    # 9 runs become 3, then 1: each round sorts and exchanges once.
    assert plan.count("Exchange hashpartitioning(run") == 2 and plan.count("Sort [run") >= 2


def test_kept_documents_have_all_columns(make_docs, odd_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert sorted(texts) == sorted({(r.text or "").translate(LOWER) for r in odd_docs.collect()})
    assert drop_exact_duplicates(make_docs()).count() == 0
