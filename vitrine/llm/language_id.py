"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its runs of three bytes, hashed to a fixed number of places and
scaled to length one. Capitals A-Z count as small letters, and everything in ASCII that is not
a letter as a space. Each language's training vectors are clustered, since one language may be
written in several styles, and a text gets the language of the centroid with the largest
cosine. A text further from it than nearly all training texts of that language were is marked
as rejected: it may be in a language that was never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.flat_text import FlatText, flat_text, slices
from vitrine.llm.tables import corpus_table, labelled_sample

PLACES = 8192
CENTROIDS = 3
#: The centroids are fitted on at most so many labelled documents of each language.
TRAINING_DOCUMENTS = 600
#: The similarity that all but this share of a language's training texts reach is its limit.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def term_counts(texts: FlatText) -> np.ndarray:
    """How often each hashed run of three bytes occurs, one row per text."""
    data = _FOLD[texts.data]
    out = np.zeros((len(texts), PLACES), np.float32)
    if len(data) > 2:
        place = ((data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35))
                 >> np.uint32(32 - 13)).astype(np.int64)
        for row, (a, b) in enumerate(zip(texts.offsets, texts.offsets[1:])):
            if b - a > 2:
                out[row] = np.bincount(place[a:b - 2], minlength=PLACES)
    return out


@dataclass
class LanguageModel:
    """Centroids as rows of unit length, the language of each, and each language's limit."""

    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def vectors(self, texts: FlatText) -> np.ndarray:
        terms = np.log1p(term_counts(texts)) * self.weights
        return terms / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-12)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest language of each vector, and its cosine."""
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.owner[best], np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _clusters(vectors: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Spherical k-means, started from texts that are far from each other."""
    centres = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(count, len(vectors)) - 1):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(turns):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == k].mean(axis=0) for k in np.unique(nearest)])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit centroids on labelled texts. Without any, every text stays of unknown language."""
    names = sorted(set(languages))
    flat, label = flat_text(pa.array(texts, pa.string())), np.array([names.index(x) for x in languages], int)
    seen = np.zeros(PLACES)
    for k in range(0, len(texts), 256):
        part = FlatText(flat.data[flat.offsets[k]:flat.offsets[min(k + 256, len(flat))]], flat.offsets[k:k + 257] - flat.offsets[k])
        seen += (term_counts(part) > 0).sum(axis=0)
    weights = (np.log((1 + len(texts)) / (1 + seen)) + 1).astype(np.float32)
    model = LanguageModel(weights, np.zeros((0, PLACES), np.float32), np.zeros(0, int), names, np.zeros(len(names)))
    vectors = model.vectors(flat)
    centroids = [_clusters(vectors[label == k], CENTROIDS) for k in range(len(names))]
    if centroids:
        model.centroids = np.vstack(centroids).astype(np.float32)
        model.owner = np.repeat(np.arange(len(names)), [len(c) for c in centroids])
        model.limits = np.array([np.quantile((vectors[label == k] @ c.T).max(axis=1), REJECTED_SHARE) for k, c in enumerate(centroids)])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``lang_pred``, ``score`` (cosine with the nearest
    centroid, 0 to 1) and ``rejected``. A text that is null or has no letter is ``und`` with
    score 0. Other columns are ignored, and repeated rows are judged each."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_rows=512):
            column = batch.column("text")
            known = np.array([bool(t and _LETTER.search(t)) for t in column.to_pylist()], bool) & (len(model.centroids) > 0)
            language, score = (model.nearest(model.vectors(flat_text(column))) if known.any()
                               else (np.zeros(len(known), int), np.zeros(len(known))))
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([model.languages[k] if ok else UNKNOWN for k, ok in zip(language, known)], pa.string()),
                pa.array(np.where(known, score, 0.0), pa.float64()),
                pa.array(~known | (score < (model.limits[language] if known.any() else 0)))], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the whole corpus, learned from two thirds of the labelled documents; the
    rest (``held_out``) shows how well it does on documents that it has not seen."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = labelled_sample(docs, docs.where(~held_out & F.col("text").isNotNull()).select("doc_id", "lang"), "lang", TRAINING_DOCUMENTS)
    model = fit_languages([r.text for r in rows], [r.lang for r in rows])
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
