"""Corpus operators on small made-up rows, against the libraries, brute force or exact round
trips. Texts are invented for the tests, insults and corrupted text included."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import (language_id, near_duplicates, preferences, quality_rules, sentence_pieces, source_mix, token_files,
                         toxicity, url_templates, vector_duplicates)
from vitrine.llm.flat_text import flat_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b", "é😀 ñ 日本　語", "x\ny\nx", "a a a a a", "▁▁ ▁a", "it's  '  s", "\x00b", "<|endoftext|>",
             "#|# $", "a" * 3000, "ab cd " * 400, " " * 900 + "x"]


def _documents(spark, texts):
    """Documents with a repeated row, a row without an id and columns named like results."""
    rows = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", 1, 2.0, True) for k, t in enumerate(texts)]
    rows += [rows[-1], (None, "no id here", None, None, None, None, None)] if rows else []
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size bigint, score double, kept boolean")


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 7))) for _ in range(n))


def _rows(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_token_files_hold_the_ids_of_the_library_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    definition = open(path, encoding="utf-8").read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    docs = _documents(spark, ODD_TEXTS)
    token_files.write_token_files(docs, definition, f"{tmp_path}/files")
    found = sorted(token_files.read_token_digests(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(len(ODD_TEXTS)), len(ODD_TEXTS) - 1]
    start = 0
    for row, text in zip(found, ["no id here", *ODD_TEXTS, ODD_TEXTS[-1]]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 5, 1000])
def test_packed_ids_round_trip(n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)) >> rng.integers(0, 64, n).astype(np.uint64)
    ids[::7] = 0
    ids = np.concatenate([ids, np.zeros(300 * (n > 5), np.uint64), np.array([(1 << 60) - 1, 1 << 60], np.uint64)])
    assert (token_files.unpack(*token_files.pack(ids)) == ids).all()


def test_sentence_pieces_equal_the_library():
    import sentencepiece

    model = sentence_pieces.model_bytes()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.sentence_pieces(model)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice("ab  \n▁ é😀1 .,th") for _ in range(rng.randrange(50))) for _ in range(200)]
    ids, lengths = own.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(lengths)
    for text, a, b, decoded in zip(texts, ends - lengths, ends, own.decode(ids.astype(np.int64), lengths)):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids[a:b].tolist() == expected and decoded == library.decode(expected)
    for _ in range(100):
        some = [rng.randrange(32000) if rng.random() < 0.5 else rng.randrange(3, 259) for _ in range(9)]
        assert own.decode(np.array(some), np.array([9])) == [library.decode(some)]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    texts = [(_words(rng, 40, "abcde"), "xx") for _ in range(30)] + [(_words(rng, 40, "vwxyzé"), "yy") for _ in range(30)]
    model = language_id.fit_languages(*map(list, zip(*texts)))
    docs = _documents(spark, [None, "", "12 34 !", _words(rng, 50, "abcde"), _words(rng, 50, "vwxyzé"), _words(rng, 50, "日本語文字")])
    found = _rows(language_id.identify_languages(docs, model))
    assert [found[k].lang_pred for k in range(5)] == ["und", "und", "und", "xx", "yy"]
    assert found[5].rejected and not found[3].rejected and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.identify_languages(docs, language_id.fit_languages([], [])).collect()} == {"und"}


def test_budgets_are_filled_as_brute_force_does():
    rng = random.Random(7)
    for _ in range(60):
        sizes = np.array(sorted(rng.sample(range(1, 30), 4)))
        counts = np.array([rng.randrange(1, 4) for _ in sizes])
        budget = rng.randrange(int((sizes * counts).sum()) + 3)
        taken = source_mix.fill_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        even = np.array([int(c) * budget // max(int((sizes * counts).sum()), 1) for c in counts]).clip(max=counts)
        best = max(s for s in (sum(sizes * np.array(p)) for p in itertools.product(*(range(e, c + 1) for e, c in zip(even, counts)))) if s <= budget)
        assert (sizes * taken).sum() == best


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(11)
    docs = _documents(spark, [_words(rng, rng.randrange(1, 60)) for _ in range(300)] + ["", None])
    rows = source_mix.mixed_words(docs).collect()
    again = source_mix.mixed_words(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == 304
    by_target = collections.defaultdict(int)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 2 for (_, target), taken in by_target.items())
    assert abs(sum(t for _, t in by_target) - 1.5 * sum(r.size for r in rows)) < 1e-6
    copies = source_mix.mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.select(F.sum(source_mix.word_count())).first()[0] == sum(r.taken for r in rows)


def _counts(text):
    words = WORD.findall(text or "")
    runs = collections.Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_and_line_labels(spark):
    rng = random.Random(2)
    good = ["\n".join(_words(rng, 12) + "." for _ in range(8)) for _ in range(40)]
    junk = ["\n".join(" | ".join(_words(rng, 12).split()) for _ in range(8)) for _ in range(40)]
    model = quality_rules.fit_labeller(flat_text(pa.array(good[:30] + junk[:30])), np.arange(60) < 30)
    texts = ODD_TEXTS + good[30:] + junk[30:]
    found = _rows(quality_rules.judge_quality(_documents(spark, texts), model))
    for k, text in enumerate(texts):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [found[len(ODD_TEXTS) + k].kept for k in range(20)] == [True] * 10 + [False] * 10

    weights = np.random.default_rng(1)
    model = quality_rules.LineLabeller(weights.normal(size=len(quality_rules.FEATURES)), weights.normal(size=(2, 2)))
    flat = flat_text(pa.array(["a b\nX 1\n|| q\nyy\nzz zz.\nA B", "q", "", "a\nb\n##"]))
    lines = quality_rules.text_lines(flat, flat.words()[0])
    labels = model.content_lines(lines)
    for text in set(lines.text):
        at = np.flatnonzero(lines.text == text)
        scores = model.scores(lines.features[at])
        best = max(itertools.product((0, 1), repeat=len(at)), key=lambda y: sum(scores[k, v] for k, v in enumerate(y))
                   + sum(model.move[a, b] for a, b in zip(y, y[1:])))
        assert list(best) == labels[at].tolist()


def test_line_labels_do_not_depend_on_how_many_documents_are_labelled(spark, monkeypatch):
    # Made-up texts, the same for all documents of a quality: any sample tells as much as the whole.
    good, junk = "these are plain words.\nso are these, mostly\nBUY # NOW", "these are plain words.\nBUY # NOW\nBUY | 100 % $"
    texts = [junk] * 10 + [good] * 60 + ["long " * quality_rules.TRAINING_BYTES] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(10 <= k < 70)) for k in range(72)], "doc_id bigint, quality int")
    whole = quality_rules.trained_labeller(docs, labels)
    monkeypatch.setattr(quality_rules, "TRAINING_DOCUMENTS", 5)
    sampled = quality_rules.trained_labeller(docs, labels)
    assert np.allclose(sampled.emit, whole.emit, atol=1e-3) and np.allclose(sampled.move, whole.move, atol=1e-3)
    # The two long junk documents are not read, but they count.
    repeated = quality_rules.fit_labeller(flat_text(pa.array([junk] * 12 + [good] * 60)), np.arange(72) >= 12)
    assert np.allclose(sampled.emit, repeated.emit, atol=1e-3)


def test_toxic_texts_are_found_by_exact_neighbours(spark):
    rng = random.Random(9)
    clean = [_words(rng, 60) for _ in range(200)]
    insults = ["zorgface", "blatherskite", "numbwit"]
    toxic = [f"{_words(rng, 30)} {rng.choice(insults)}, {_words(rng, 30)} {rng.choice(insults)}" for _ in range(60)]
    index = toxicity.index_examples(list(range(220)), clean[:170] + toxic[:50], [0] * 170 + [1] * 50)
    found = _rows(toxicity.score_toxicity(_documents(spark, [None, "", *clean[170:], *toxic[50:]]), index))
    assert [found[k].predicted for k in range(42)] == [0] * 32 + [1] * 10
    assert all(0 <= r.score <= 1 for r in found.values()) and found[41].evidence
    flat = flat_text(pa.array(clean[:170] + toxic[:50]))
    text, term, weight = index.vectors(flat)
    whole = np.zeros((220, len(index.terms)))
    whole[text, term] = weight
    for k in np.unique(text):
        cosines = np.sort(whole @ whole[k])[::-1]
        assert np.allclose(index.nearest(term[text == k], weight[text == k])[1], cosines[cosines > 0][:toxicity.NEIGHBOURS])
    assert toxicity.index_examples([], [], []).score(flat)[0].tolist() == [0.5] * 220


def test_toxicity_does_not_depend_on_how_many_clean_texts_are_labelled(spark, monkeypatch):
    rng = random.Random(4)
    # Made-up texts: the word is in 40 of 50 toxic and in 60 of 600 clean ones, so it tells of a toxic text at 40 %.
    texts = [_words(rng, 20) + (" zorgface" if k < 40 or 50 <= k < 110 else "") for k in range(650)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 50)) for k in range(650)], "doc_id bigint, toxic int")
    asked = flat_text(pa.array(["zorgface", "nothing known"]))
    whole = toxicity.labelled_index(docs, labels, F.lit(True)).score(asked)[0]
    monkeypatch.setattr(toxicity, "EXAMPLES", 50)
    sampled = toxicity.labelled_index(docs, labels, F.lit(True)).score(asked)[0]
    assert whole[0] < 0.5 and np.allclose(sampled, whole, atol=0.1)


@pytest.mark.parametrize("labelled", [[], [(99, 1), (98, 0)], [(0, 1), (1, 1)]])
def test_no_document_is_dropped_without_examples_of_both_labels(spark, labelled):
    docs = _documents(spark, ["some text", "another text", "", None])
    index = toxicity.labelled_index(docs, spark.createDataFrame(labelled, "doc_id bigint, toxic int"), F.lit(True))
    assert toxicity.drop_toxic_documents(docs, index).count() == docs.count() == 6
    assert toxicity.score_toxicity(docs, index).where("predicted != int(score >= 0.5)").isEmpty()


def _shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for n in (6, 40, 90):
        base = _words(rng, n).split()
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = _words(rng, 1)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    sets = [_shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((find(i), find(j)))
            parent[high] = low
    docs = _documents(spark, texts)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), find(r.doc_id)) and r.kept == (r.doc_id == r.component_id)
    rest = near_duplicates.drop_near_duplicates(docs)
    assert rest.columns == docs.columns
    assert sorted(r.doc_id for r in rest.where("doc_id IS NOT NULL").collect()) == sorted({find(k) for k in range(len(texts))})


def test_a_text_stays_when_its_id_is_also_that_of_a_copy(spark):
    rng = random.Random(12)
    x, y, z, v = (_words(rng, 60) for _ in range(4))
    rows = [(3, x), (5, x), (5, y), (6, z), (7, z + " end"), (7, v), (8, v + " end"), (9, "once"), (9, "once"), (None, x)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(left) == 6 and {tuple(r) for r in left} == {(3, x), (5, y), (6, z), (8, v + " end"), (9, "once"), (None, x)}


@pytest.mark.parametrize("cell", [24 * 8, 1 << 20])
def test_near_vectors_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_duplicates, "TILE", 7)
    monkeypatch.setattr(vector_duplicates, "CELL", cell)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 24))
    rows = [(k, (centres[k % 6] + rng.normal(size=24) * 0.12 * (k % 3)).tolist(), k % 2, "x") for k in range(90)]
    rows += [(90, rows[1][1], 1, "copy"), (91, None, 0, ""), (92, [0.0] * 24, 0, ""), (93, [float("nan")] * 24, 0, ""), (94, [None] * 24, 0, ""),
             (95, rows[0][1], None, ""), (96, [], 0, ""), (97, [1.0, 2.0], 0, ""), (98, [2.0, 4.0], 0, ""), (99, [float("inf")] * 24, 1, "")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, kept string")
    usable = {k: np.array(v, np.float32).astype(float) for k, v, label, _ in rows
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    label = {r[0]: r[2] for r in rows}
    near = {(a, b) for a, b in itertools.permutations(usable, 2) if label[a] == label[b] and len(usable[a]) == len(usable[b])
            and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98}
    found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(vectors).collect()}
    assert len(found) == len(rows) and near
    least = {k: k for k in found}
    for _ in found:
        for a, b in near:
            least[a] = min(least[a], least[b])
    for k, r in found.items():
        assert (r.n_links, r.component_id, r.kept) == (sum(a == k for a, _ in near), least[k], least[k] == k)


def test_urls_follow_the_longest_rule_and_else_their_template(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/2#y", "http://shop.com/en/3", "ftp://x.net/fr/9", "http://notnet/fr/9",
            "http://x.net/frites", None, "no scheme", "", "http://a.org", "http://com/x"]
    urls += [f"http://m{k % 3}.example.com/en/{k}" for k in range(60)] + [f"http://x.com/de/{k}" for k in range(60)]
    urls += ["http://new.org/en/77", "http://new.org/de/77"]
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = {r.page_id: r for r in url_templates.judge_urls(pages).collect()}
    assert len(found) == len(urls)
    expected = [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/2", "example.com/en/", "block"),
                ("shop.com", "/en/3", "com/", "allow"), ("x.net", "/fr/9", "net/fr/", "block"), ("notnet", "/fr/9", None), ("x.net", "/frites", None),
                ("", "", None), ("", "", None), ("", "", None), ("a.org", "", None), ("com", "/x", "com/", "allow")]
    for k, values in enumerate(expected):
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict)[:len(values)] == values
    assert [found[len(urls) - 2 + k].verdict for k in (0, 1)] == ["block", "allow"]
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_preference_pairs_share_one_prompt(spark):
    schema = "pair_id bigint, turn bigint, role string, text string, part string"
    start = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", ""), (1, 2, "user", None, "")]
    chosen = spark.createDataFrame([*start, start[0], (1, 3, "assistant", "good", ""), (2, 0, "user", "same", ""), (None, 0, "user", "x", "")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "bad", ""), (1, 4, "user", "why?", ""), (2, 0, "user", "same", "")], schema)
    found = sorted(tuple(r) for r in preferences.preference_examples(chosen, rejected).collect())
    text = "<|{}|>\n{}<|end|>\n".format
    assert found == [
        (1, "chosen", 3, text("assistant", "good"), True), (1, "prompt", 0, text("user", "hi"), False),
        (1, "prompt", 1, text("assistant", "hello"), False), (1, "prompt", 2, text("user", ""), False),
        (1, "rejected", 3, text("assistant", "bad"), True), (1, "rejected", 4, text("user", "why?"), False), (2, "prompt", 0, text("user", "same"), False)]


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = _documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    index = toxicity.labelled_index(docs, labels, F.lit(True))
    results = [language_id.identify_languages(docs, language_id.fit_languages([], [])), source_mix.mixed_words(docs), source_mix.mixed_documents(docs),
               quality_rules.judge_quality(docs, quality_rules.trained_labeller(docs, labels)), toxicity.score_toxicity(docs, index),
               near_duplicates.near_duplicate_groups(docs), sentence_pieces.digest_encoding(docs, sentence_pieces.model_bytes()),
               vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))]
    assert [r.count() for r in results] == [0] * len(results)
