"""Ranked search, quality rules and token alignment against plain versions of themselves."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from homescope.llm import alignment, anomalies, ranking

TEXTS = [None, "", "   ", "one", "ONE two", "One two two three. " * 30, "naïve  café\n\t日本語 😀 <|endoftext|>", "x" * 3000,
         "a b " * 3000, "two▁words", " lead and trail ", "It's 12345.67, isn't it?\n\nYes\r\n it is!  ", "#$ | " * 60,
         "Ünder größe straße élan. " * 80]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)] + [(3, "one", "clash", 1), (None, "one two", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int")


def _plain_ranking(docs, items, top):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    split = lambda text: [w.translate(lower) for w in pattern.findall(text or "")]
    held = [(i, Counter(split(t))) for i, t in docs if split(t)]
    number, length = len(held), sum(sum(c.values()) for _, c in held)
    holding, want = Counter(t for _, c in held for t in c), []
    for item, text in items:
        scored = []
        for doc, times in held:
            usual = 50 + 50 * sum(times.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * times[t] // (1000 * times[t] + 20 * usual)) for t in set(split(text)) if t in times)
            if score > 0:
                scored.append((-score, doc is None, doc))
        want += [(item, k + 1, doc, -s) for k, (s, _, doc) in enumerate(sorted(scored, key=lambda r: r[:2] + (r[2] or 0,))[:top])]
    return want


def test_ranking_equals_scoring_every_document(spark, docs, monkeypatch):
    rng = np.random.default_rng(5)
    made = [(100 + i, " ".join(f"w{k}" for k in rng.zipf(1.3, rng.integers(1, 80)) if k < 4000)) for i in range(3000)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    items = [(k, made[37 * k][1]) for k in range(20)] + [(50, "two ONE"), (51, None), (52, "absent"), (53, "größe, straße")]
    table = spark.createDataFrame([(*r, "clash") for r in items], "item_id long, text string, doc_id string")
    want = _plain_ranking([tuple(r) for r in both.collect()], items, 7)
    assert sorted(map(tuple, ranking.rank_documents(both, table, 7).collect())) == sorted(want)
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 5)
    monkeypatch.setattr(ranking, "SLOTS", 8)  # bounds that are hardly tight
    assert sorted(map(tuple, ranking.rank_documents(both.repartition(5), table, 7).collect())) == sorted(want)
    assert ranking.rank_documents(both.limit(0), table).count() == 0
    assert ranking.rank_documents(both, table.limit(0)).count() == 0


def test_rule_counts_by_hand_and_by_a_plain_version():
    assert anomalies.rule_statistics(b"a b c\nx # y\na b c\n\n a b")[0] == [11, 11, 1, 1, 6]
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = " ".join(rng.choice(["a", "b", "é", "d\n", "|"], rng.integers(0, 30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert anomalies.rule_statistics(text.encode())[0] == [
            len(words), sum(map(len, words)), text.count("|"), len(lines) - len(set(lines)), len(repeated)]


def test_rules_drop_anomalies_that_labels_do_not_name(spark, docs):
    # Made-up texts: ordinary ones, and ones full of symbols.
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in "rstlmnp" for b in ("ana", "ilo", "ebu", "osi", "atu", "emi")]
    made = []
    for i in range(600):
        mark = "$$$ " if i % 6 == 0 else " "
        made.append((i, mark.join(rng.choice(words, rng.integers(60, 200)))))
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 > 0), "clash") for i in range(0, 600, 2)] + [(1, None, "")],
                                   "doc_id long, quality int, kept string")
    found = anomalies.judge_documents(table, labels).collect()
    assert len(found) == 600 and all(r.kept == (r.doc_id % 6 > 0) and not r.base_failed for r in found)
    odd = {r.doc_id: r for r in anomalies.judge_documents(docs, labels.limit(0)).collect()}
    assert odd[0].base_failed and odd[8].base_failed and not odd[0].kept and odd[0].n_words == 0
    assert anomalies.judge_documents(docs, labels).count() == docs.count()
    assert anomalies.judge_documents(docs.limit(0), labels).count() == 0


def _plain_alignment(texts, pair):
    """Groups and links by walking through the bytes of each text."""
    aligned = []
    for text in texts:
        ids_a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = pair.b.encode(text) if text else []
        spelled = [b"".join(table[i] for i in ids) for table, ids in ((pair.bytes_a, ids_a), (pair.bytes_b, ids_b))]
        if not text or spelled != [(" " + text).encode()] * 2:
            aligned.append(([], [], []))
            continue
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((pair.bytes_a, ids_a), (pair.bytes_b, ids_b))]
        groups, a, b = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_a, to_b = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids_a[a:to_a], ids_b[b:to_b]))
            a, b = to_a, to_b
        aligned.append((ids_a, ids_b, groups))
    counts = Counter(p for _, _, groups in aligned for p in {(a, b) for x, y in groups for a in x for b in y})
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = []
    for ids_a, ids_b, groups in aligned:
        links = [(a, b) for x, y in groups for a in x for b in y]
        rows.append((len(ids_a), len(ids_b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
                     sum(counts[p] for p in links), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    return rows


@pytest.mark.parametrize("frequent", [1, 40, 1_000_000])
def test_alignment_equals_a_walk_through_the_bytes(spark, docs, frequent):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_documents(docs, *paths)
    found = alignment.weigh_links(aligned, frequent).collect()
    texts = [r.text for r in docs.collect()]
    got = sorted((r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found)
    assert got == sorted(_plain_alignment(texts, alignment.token_pair(*paths)))
    assert alignment.weigh_links(alignment.align_documents(docs.limit(0), *paths)).count() == 0


def test_lanes_meet_where_one_walk_would():
    rng = np.random.default_rng(0)
    whole = np.unique(rng.integers(1, 40_000, 9000))
    ends_a, ends_b = (np.union1d(whole[rng.random(len(whole)) < 0.6], [20_000, 40_000]) for _ in range(2))
    firsts = np.array([0, np.searchsorted(ends_a, 20_000) + 1])
    groups, links = alignment.merge_in_lockstep(ends_a, ends_b, firsts)
    assert ends_a[groups[:, 1] - 1].tolist() == np.intersect1d(ends_a, ends_b).tolist()
    assert ends_b[groups[:, 3] - 1].tolist() == np.intersect1d(ends_a, ends_b).tolist()
    assert len(links) == ((groups[:, 1] - groups[:, 0]) * (groups[:, 3] - groups[:, 2])).sum() == len(np.unique(links, axis=0))


def test_forest_and_threshold_come_from_all_labelled_rows(spark):
    # Made-up statistics: good rows near 0, and one bad row in ten that differs in one place.
    rng = np.random.default_rng(6)
    good = np.arange(21_000) % 10 > 0
    stats = rng.uniform(0, 0.2, (len(good), 8))
    stats[~good, 3] = rng.uniform(0.1, 1, (~good).sum())
    labelled = spark.createDataFrame([(v.tolist(), int(q)) for v, q in zip(stats, good)], "stats array<double>, quality int")
    forest, threshold = anomalies.fit_forest(labelled)
    assert forest.paths.max() > 8 and anomalies.fit_forest(labelled.where("quality = 1")) == (None, float("inf"))
    scores = forest.score(stats)
    right = lambda cut: (scores[good] < cut).mean() + (scores[~good] >= cut).mean()
    assert 1.5 < right(threshold) == pytest.approx(max(right(cut) for cut in np.unique(scores)))
