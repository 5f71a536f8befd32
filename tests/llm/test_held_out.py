"""Language and toxicity are learned from documents that are not held out, on made-up texts."""

from __future__ import annotations

import random
import zlib

from vitrine.llm.language_id import document_languages
from vitrine.llm.toxicity import document_toxicity


def _text(rng, letters, n=40):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def _held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_languages_of_held_out_documents_are_not_learned(spark, tmp_path):
    rng, rows = random.Random(1), []
    for k in range(240):
        lang = "zz" if _held_out(k, 3, 1) and k % 2 else ("aa", "bb")[k % 4 > 1]
        rows.append((k, _text(rng, {"aa": "abcdef", "bb": "mnopqr", "zz": "uvwxyz"}[lang]), lang, "s"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and any(lang == "zz" for *_, lang, _ in rows)
    for k, _, lang, _ in rows:
        assert found[k].held_out == _held_out(k, 3, 1) and 0 <= found[k].score <= 1
        assert found[k].lang_pred == lang if lang != "zz" else found[k].lang_pred in ("aa", "bb")


def test_toxic_words_of_held_out_documents_are_not_learned(spark, tmp_path):
    rng, rows, labels = random.Random(2), [], []
    for k in range(400):
        # Two invented insults; the second one is labelled in held-out documents only.
        toxic = k % 4 == 0
        word = "" if not toxic else "grubble" if _held_out(k, 5, 0) and k % 8 == 0 else "snarfle"
        rows.append((k, f"{_text(rng, 'abcdefgh', 20)} {word} {_text(rng, 'abcdefgh', 20)} {word}", "en", "s"))
        labels.append((k, 1, int(toxic)))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and any("grubble" in text for _, text, *_ in rows)
    for k, text, *_ in rows:
        assert found[k].held_out == _held_out(k, 5, 0) and found[k].predicted == (found[k].score >= 0.5) == ("snarfle" in text)
        assert not any(_held_out(e, 5, 0) for e in found[k].evidence)
