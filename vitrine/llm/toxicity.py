"""Toxicity from the nearest labelled examples.

A text is the TF-IDF vector of its words that tell toxic from clean examples apart; other
words would only blur distances. Labelled examples lie in an inverted index whose postings are
cut into blocks of examples. The largest weight of a term in a block bounds the cosine of all
its examples, so blocks are read from the highest bound down, and the search stops when no
block can hold a nearer example: the neighbours are exact. They vote with weights that fall
with their distance, and the share of toxic votes, drawn towards the share among all labelled
documents, is the score. The ids of the nearest examples are its evidence.

Only so many documents of each label become examples, so the rarer label is often taken more
completely. Each example therefore counts for as many labelled documents as it stands for, and
all that are equally near vote, so a score does not drift as more documents are labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.flat_text import FlatText, flat_text, slices
from vitrine.llm.tables import corpus_table, labelled_sample, sample_weights

#: At most so many labelled documents of each kind become examples.
EXAMPLES = 2000
#: A word is used if its chi-square for the label reaches this, so many examples have it, and
#: it changes the odds of the label at least by this factor, however many examples there are.
MIN_CHI_SQUARE, MIN_EXAMPLES, MIN_ODDS = 20.0, 4, 4.0
BLOCK = 64
NEIGHBOURS = 15
PRIOR_VOTES = 0.5
TOXIC_SCORE = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def letter_words(texts: FlatText) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every run of letters, whatever stands around it."""
    starts, ends, first = texts.spans(_LETTER[texts.data])
    return np.repeat(np.arange(len(texts)), np.diff(first)), texts.hasher(fold_case=True)(starts, ends)


def _slices(texts: FlatText, rows: int = 256) -> Iterator[tuple[int, FlatText]]:
    """The texts in parts, each with the number of its first text."""
    for k in range(0, len(texts), rows):
        at = texts.offsets[k:k + rows + 1]
        yield k, FlatText(texts.data[at[0]:at[-1]], at - at[0])


def _joined(parts: Iterator[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]


def _pairs(text: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, and how often each occurs."""
    key, count = np.unique(text * terms + term, return_counts=True)
    return key // terms, key % terms, count


@dataclass
class ExampleIndex:
    """Examples with at least one known word. The postings of term ``t`` for block ``b`` are
    ``cuts[t, b]:cuts[t, b + 1]``."""

    terms: np.ndarray
    rarity: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    cuts: np.ndarray
    highest: np.ndarray
    share: float
    share_without: float

    def vectors(self, texts: FlatText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, weight) of every known word of each text, scaled to length one."""
        text, word = letter_words(texts)
        at = np.minimum(np.searchsorted(self.terms, word), max(len(self.terms) - 1, 0))
        known = self.terms[at] == word if len(self.terms) else np.zeros(len(word), bool)
        text, term, count = _pairs(text[known], at[known], max(len(self.terms), 1))
        weight = (1 + np.log(count)) * self.rarity[term]
        length = np.sqrt(np.bincount(text, weight ** 2, len(texts)))
        return text, term, weight / length[text]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int = NEIGHBOURS,
                ties: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest cosines, and these, in falling order. With ``ties``, all
        that are as near as the last one are added."""
        slack = 1e-9 if ties else -1e-12
        bounds = weights @ self.highest[terms]
        found, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(cosines) >= count and bounds[block] <= cosines[count - 1] - slack):
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                part = slice(self.cuts[term, block], self.cuts[term, block + 1])
                scores[self.example[part] - block * BLOCK] += weight * self.weight[part]
            near = np.flatnonzero(scores)
            found, cosines = np.append(found, near + block * BLOCK), np.append(cosines, scores[near])
            order = np.lexsort((found, -cosines))
            found, cosines = found[order], cosines[order]
            kept = np.count_nonzero(cosines >= cosines[count - 1] - slack) if ties and len(cosines) > count else count
            found, cosines = found[:kept], cosines[:kept]
        return found, np.minimum(cosines, 1.0)

    def score(self, texts: FlatText) -> tuple[np.ndarray, list[list[int]]]:
        """The chance that each text is toxic, and the ids of its nearest examples."""
        scores, evidence, seen = np.full(len(texts), self.share_without), [[] for _ in range(len(texts))], {}
        text, term, weight = self.vectors(texts)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        for a, b in zip(begins.tolist(), np.append(begins[1:], len(text)).tolist()):
            key = term[a:b].tobytes() + weight[a:b].tobytes()
            if key not in seen:
                near, cosines = self.nearest(term[a:b], weight[a:b], ties=True)
                votes = cosines ** 2 * self.stands_for[near]
                seen[key] = ((votes @ self.toxic[near] + PRIOR_VOTES * self.share) / (votes.sum() + PRIOR_VOTES),
                             self.doc_ids[near[:3]].tolist())
            scores[text[a]], evidence[text[a]] = seen[key]
        return scores, evidence

    def rejected(self, scores: np.ndarray) -> np.ndarray:
        """Whether to drop texts with these scores. Without examples of both labels nothing is
        known about any text, and none is dropped."""
        return (scores >= TOXIC_SCORE) & (len(np.unique(self.toxic)) == 2)


def index_examples(doc_ids: list[int], texts: list[str], toxic: list[int], stands_for: np.ndarray | None = None) -> ExampleIndex:
    """Choose the words and build the index. ``stands_for`` has the weight of each example, one
    on average; by default all count the same. Without examples every score is one half."""
    flat, label = flat_text(pa.array(texts, pa.string())), np.array(toxic, float)
    stands_for = np.ones(len(texts)) if stands_for is None else stands_for
    def distinct_words(first: int, part: FlatText) -> tuple[np.ndarray, np.ndarray]:
        text, word = letter_words(part)
        words, term = np.unique(word, return_inverse=True)
        text, term, _ = _pairs(text, term, max(len(words), 1))
        return text + first, words[term]

    nothing = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text, word = _joined([nothing, *(distinct_words(*part) for part in _slices(flat))])
    words, term = np.unique(word, return_inverse=True)
    n, n_toxic = max(len(texts), 1), label.sum()
    has, has_toxic = np.bincount(term, minlength=len(words)), np.bincount(term, label[text], len(words))
    spread = has * (n - has) * n_toxic * (n - n_toxic)
    chi_square = n * (has_toxic * n - has * n_toxic) ** 2 / np.maximum(spread, 1e-9)
    odds = (has_toxic + 0.5) * (n - n_toxic + 1) / ((has - has_toxic + 0.5) * (n_toxic + 1))
    used = (np.maximum(odds, 1 / odds) >= MIN_ODDS) & (chi_square >= MIN_CHI_SQUARE) & (has >= MIN_EXAMPLES) & (spread > 0)
    share = (label @ stands_for + 1) / (len(texts) + 2)
    rarity = np.log(1 + n / np.bincount(term, stands_for[text], len(words))[used])
    index = ExampleIndex(words[used], rarity, np.array(doc_ids, np.int64), label, stands_for, np.zeros(0, int), np.zeros(0),
                         np.zeros((0, 1), int), np.zeros((0, 0)), share, share)
    weighted = ((first, index.vectors(part)) for first, part in _slices(flat))
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    text, term, weight = _joined([nothing, *((text + first, term, weight) for first, (text, term, weight) in weighted)])
    without = np.bincount(text, minlength=len(texts)) == 0
    index.share_without = (label[without] @ stands_for[without] + share) / (stands_for[without].sum() + 1)
    order = np.lexsort((text, term))
    text, term, index.weight = text[order], term[order], weight[order]
    blocks = -(-len(texts) // BLOCK)
    index.example = text
    place = term * (blocks + 1) + text // BLOCK
    index.cuts = np.searchsorted(place, np.arange(used.sum() * (blocks + 1))).reshape(-1, blocks + 1)
    index.highest = np.zeros((used.sum(), blocks))
    np.maximum.at(index.highest, (term, text // BLOCK), index.weight)
    return index


def labelled_index(docs: DataFrame, labels: DataFrame, usable: Column) -> ExampleIndex:
    """An index over a fixed sample of the usable labelled documents."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    ids = docs.where(usable & F.col("text").isNotNull()).select("doc_id").join(known, "doc_id")
    rows = labelled_sample(docs, ids, "_toxic", EXAMPLES)
    toxic = [r["_toxic"] for r in rows]
    weights = sample_weights(np.array(toxic, int), np.array([r.n_labelled for r in rows], float))
    return index_examples([r.doc_id for r in rows], [r.text for r in rows], toxic, weights)


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``score``, ``predicted`` (1 from a score of one half)
    and ``evidence``, the ids of its nearest examples. A null or empty text has no known word and
    gets the share of toxic ones among such examples. Other columns are ignored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, evidence = index.score(flat_text(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_SCORE).astype(np.int32)),
                                   pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double, predicted int, evidence array<bigint>")


def drop_toxic_documents(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """The rows of ``docs`` that do not score as toxic, with all their columns: every row
    if there are no examples of both labels."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(~index.rejected(index.score(flat_text(batch.column("text")))[0])))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole corpus, learned from four fifths of the labelled documents; the
    rest (``held_out``) shows how well it does on documents that it has not seen."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    index = labelled_index(docs, corpus_table(spark, root, "labels"), ~held_out)
    return score_toxicity(docs, index).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
