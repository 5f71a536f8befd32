"""Very long words, on made-up texts: some that running sums cannot tell apart, and some with
many merges."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from vitrine.llm import near_duplicates, sentence_pieces, token_files
from vitrine.llm.flat_text import flat_text
from vitrine.llm.tables import maybe_among


def _same_sum(size, letters):
    """Two words whose running sums agree modulo 2 ** 64, whatever the base: each letter goes by
    the number of ones in its place."""
    return ["".join(letters[(bin(k).count("1") + flip) % 2] for k in range(size)) for flip in (0, 1)]


@pytest.mark.parametrize("fold_case", [False, True])
def test_different_words_get_different_hashes(fold_case):
    words = _same_sum(1024, "ab") + _same_sum(4096, "xy")
    texts = flat_text(pa.array(words))
    starts, ends, _ = texts.words()
    assert len(set(texts.hasher(fold_case)(starts, ends).tolist())) == 4
    upper = flat_text(pa.array([words[0].upper()]))
    same = upper.hasher(fold_case)(*upper.words()[:2])[0] == texts.hasher(fold_case)(starts[:1], ends[:1])[0]
    assert same == fold_case


def test_long_words_get_the_ids_of_the_libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = _same_sum(1024, "ab") + _same_sum(2048, "th") + ["".join(rng.choices(letters, k=n)) for letters, n in (
        ("a", 3001), ("ab", 401), ("inging", 2000), ("etaoinshr", 9000), ("stréçà", 3000))]
    model = sentence_pieces.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, lengths = sentence_pieces.sentence_pieces(model).encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in library.encode(t, add_bos=True, add_eos=True)]
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8").read()
    byte_level = Tokenizer.from_str(definition)
    encoder, found = token_files.byte_level_encoder(definition), []
    for text in texts:
        flat = flat_text(pa.array([text]))
        found.append(encoder(flat, flat.offsets[:1])[0].tolist())
    assert found == [byte_level.encode(t, add_special_tokens=False).ids for t in texts]


def test_near_copies_among_rows_with_clashing_columns(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, "a", 1, 1), (2, text + " more", "b", 2, 2), (3, "alone", "c", 3, 3), (3, "alone", "c", 3, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, row int, _node int")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(tuple(r) for r in left.collect()) == [rows[0], rows[2]]


def test_only_rows_that_are_surely_absent_are_held_back(spark):
    wanted = spark.range(0, 3000, 3).toDF("k").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    rows = maybe_among(spark.range(3000).toDF("k").union(spark.sql("SELECT CAST(NULL AS BIGINT)")), wanted, "k").collect()
    assert len(rows) == 3001 and all(r.maybe for r in rows if r.k is not None and r.k % 3 == 0)
    assert sum(r.maybe for r in rows) < 1010 and not next(r for r in rows if r.k is None).maybe
