"""The filter audit against running all filters in all orders, on made-up documents."""

from __future__ import annotations

import collections
import itertools
import random
import re

from vitrine.llm.filter_audit import audit_text_filters, paths_over_edges

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _failures(docs):
    """The set of filters that each (doc_id, text) fails."""
    first = {}
    for doc_id, text in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    found = []
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id}.items() if fails})
    return found


def _expected(rows, labels):
    docs = [(r[0], r[1]) for r in rows]
    parts = collections.defaultdict(list)
    for (doc_id, _, source), failed in zip(rows, _failures(docs)):
        parts[source or ""].append((failed, labels.get(doc_id, (None, None))))
    out = {}
    for part, held in parts.items():
        total = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = held
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                before = len([x for x in held if name in x[0]]) - len(gone)
                left = [x for x in left if name not in x[0]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), before, len([x for x in held if x[0] == {name}]),
                    len([x for x in gone if x[1][0] == 1]), len([x for x in gone if x[1][1] == 1])]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "A#", "É ção " * 60]
    for _ in range(120):
        words = [rng.choice(["ab", "Cd", "e%f", "gh|", *(f"w{k}" for k in range(300))]) for _ in range(rng.choice([10, 49, 50, 51, 80]))]
        texts.append(rng.choice([" ", "\n", "\x0b"]).join(words))
    texts += rng.choices(texts, k=60)
    rows = [(k * 3, t, rng.choice(["web", "books", None, ""])) for k, t in enumerate(texts)]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, len(rows) * 3, 2)}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, source string, failed string, kept int")
    found = audit_text_filters(docs, spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int"))
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in found.collect()} == _expected(rows, labels)


def test_every_order_crosses_one_edge_per_filter():
    paths = paths_over_edges(4)
    assert all(sum(w for (_, k), w in paths.items() if k == filter_) == 24 for filter_ in range(4))


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = "doc_id bigint, text string, source string"
    assert audit_text_filters(spark.createDataFrame([], docs), labels).isEmpty()
    one = audit_text_filters(spark.createDataFrame([(1, None, None), (1, None, None)], docs), labels)
    assert one.count() == 600 and one.where("good_lost + toxic_lost > 0 OR kept + removed > 2").isEmpty()
