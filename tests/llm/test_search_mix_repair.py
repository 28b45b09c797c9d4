"""Ranked search, source mixing and conversation repair, each held against a plain version on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from tidemark.llm.conversation_repair import repair_report, repaired_turns
from tidemark.llm.ranked_search import search_documents
from tidemark.llm.source_mix import fit_budget, mix_sources

# --- ranked search ---------------------------------------------------------------------

DOCS = "doc_id long, text string, n_terms string, ids string"


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_search(docs, items, best=10):
    held = {doc: Counter(plain_terms(text)) for doc, text in docs if doc is not None}
    sizes = {doc: sum(c.values()) for doc, c in held.items()}
    n_docs, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            score = 0
            for t in plain_terms(text):
                if tf := counts[t]:
                    m = 25 + 75 * sizes[doc] * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += weight * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(out, key=str)


def test_ranked_search_finds_the_best_documents_in_order(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "日本", "A1", "a1"]

    def text(n):
        return rng.choice(" ,-_\n").join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))

    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, "!?"), (None, "w1"), (2003, text(20000))]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "unseen"), (10, " ".join(words * 2)), (None, "w3 w3")]
    # More distinct terms than one mask word holds.
    assert len(set(plain_terms(items[10][1]))) > 60
    found = search_documents(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3),
                             spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items)
    in_passes = search_documents(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS),
                                 spark.createDataFrame(items, "item_id long, text string"), item_chars=150)
    assert sorted(map(tuple, in_passes.collect()), key=str) == plain_search(docs, items)


def test_ranked_search_over_nothing(spark):
    nothing, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(nothing, items).isEmpty()
    assert search_documents(spark.createDataFrame([(1, "a", "", "")], DOCS), items.limit(0)).isEmpty()


# --- mixing sources --------------------------------------------------------------------

def test_budgets_are_met_as_nearly_as_whole_documents_allow():
    rng = random.Random(5)
    for _ in range(200):
        sizes = sorted(rng.sample(range(1, 40), rng.randint(1, 5)))
        counts = [rng.randint(1, 4) for _ in sizes]
        budget = rng.randint(0, sum(s * c for s, c in zip(sizes, counts)))
        taken = fit_budget(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        # The even part of every size is fixed; the rest is the best of all choices.
        even = [c * budget // sum(s * c for s, c in zip(sizes, counts)) for c in counts]
        sums = [sum(s * t for s, t in zip(sizes, ts))
                for ts in itertools.product(*[range(e, c + 1) for e, c in zip(even, counts)])]
        assert abs(sum(s * int(t) for s, t in zip(sizes, taken)) - budget) == min(abs(s - budget) for s in sums)


def test_sources_share_the_words_by_weight(spark):
    rng = random.Random(6)
    sources = ["b", "a", "é", None, "c"]
    docs = [(i, " \t".join(["w"] * rng.randint(0, 60)), sources[0] if i % 2 else rng.choice(sources[1:]), "x", "y")
            for i in range(3000)]
    docs += [(9000, None, "a", "", ""), (9001, "　\x85", "tiny", "", ""), docs[0], (None, "one two", "a", "", "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, size string, taken string")
    rows = mix_sources(table).collect()
    assert len(rows) == len(docs)
    size = Counter()
    for _, text, source, *_ in docs:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(size, 0.0), float(sum(size.values())), set(size)
    while left > 1e-6:     # share by weight, cut at three times the source, share the excess again
        unit = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        left = sum(max(0, target[s] - 3 * size[s]) for s in open_)
        open_ = {s for s in open_ if target[s] < 3 * size[s]}
        target = {s: min(t, 3 * size[s]) for s, t in target.items()}
    taken = Counter()
    for r in rows:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        assert r.taken % max(1, r.size) == 0 and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in size if s != "tiny")
    again = mix_sources(table.repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mix_sources(table.limit(0)).isEmpty()


# --- conversations ---------------------------------------------------------------------

def plain_repair(turns):
    """The cheapest alignment of (initial, fault) with any allowed sequence of roles, by edit distance."""
    @cache
    def align(wanted, i, j):
        options = []
        if i == len(turns) and j == len(wanted):
            return 0, ""
        if i < len(turns):
            initial, fault = turns[i]
            cost, edits = align(wanted, i + 1, j)
            options.append((cost + 4, "D" + edits))
            if j < len(wanted) and fault not in ("blank", "duplicate"):
                cost, edits = align(wanted, i + 1, j + 1)
                cost += 3 * (fault == "truncated")
                if initial == wanted[j]:
                    options.append((cost, "K" + edits))
                if wanted[j] != "s":
                    options.append((cost + 3, "R" + edits))
        if j < len(wanted) and wanted[j] != "s":
            cost, edits = align(wanted, i, j + 1)
            options.append((cost + 3, "I" + edits))
        return min(options, default=(10 ** 9, ""))

    allowed = [s + "ua" * n for n in range(len(turns) + 2) for s in ("", "s") if n or not s]
    return min(align(wanted, 0, 0) for wanted in allowed)


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen
                   else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations, most of them broken in several ways."""
    rng = random.Random(11)
    roles = ["system", "user", "user", "assistant", "assistant", "tool"]
    texts = ["Yes.", "No!", "Why? ", "and then", " \n", "", "é", "Well.", "Go on.", "So."]
    return {c: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 9))] for c in range(300)}


def test_repairs_are_the_cheapest_alignments(spark, chats):
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, role, text in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    report = {r.conv_id: r for r in repair_report(table).collect()}
    texts = {c: [] for c in chats}
    for r in repaired_turns(table).orderBy("conv_id", "position").collect():
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert set(report) == set(chats)
    for c, turns in chats.items():
        faults = faults_of([t[1:] for t in turns])
        r = report[c]
        assert (r.cost, r.audit) == plain_repair(tuple((role[0], f) for (_, role, _), f in zip(turns, faults))), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in texts[c]))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(texts[c]).encode()).hexdigest()


def test_odd_and_endless_conversations(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 9, "assistant", "Yes."),
            (2, None, "", "no role."), (None, 1, "user", "Lost?"), (None, 2, "assistant", "Yes.")]
    rows += [(3, t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(5000)]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].gaps, found[1].audit, found[1].blank, found[1].duplicate) == (3, "DKDK", 1, 1)
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "D", 4)
    assert (found[None].audit, found[3].audit, found[3].cost) == ("KK", "K" * 5000, 0)
    assert repair_report(spark.createDataFrame([], schema)).isEmpty()
