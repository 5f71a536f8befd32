"""Quality rules: counts over whole texts, and line labels from a conditional random field.

Every line of a text is described by a few numbers (how much of it is symbols, capitals or
digits, whether an earlier line repeats it, ...). A linear-chain conditional random field with
two labels, content and boilerplate, weighs these numbers together with the label of the line
before. The most likely sequence of labels (Viterbi) marks the content lines, and the share of
words in them decides whether the document stays.

Both the counts and the decoding work on all lines of many texts at once. The best path is
found from the best score of a path that ends in each label of a line and of one that starts
there; each is a running product of 2 x 2 matrices under (max, +), taken in doubling steps, so
the number of steps grows with the logarithm of the number of lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.flat_text import FlatText, flat_text, slices, windows
from vitrine.llm.tables import corpus_table, labelled_sample, sample_weights

MIN_WORDS = 50
#: A text fails when more than this percentage of its words lies in repeated 3-word runs.
MAX_REPEATED_PERCENT = 50
#: A document is kept when at least this share of its words lies in content lines.
MIN_CONTENT_SHARE = 0.5
#: The labeller is fitted on at most so many labelled documents of each kind.
TRAINING_DOCUMENTS = 1000
#: Longer texts are left out of the fit, so that it has a bounded size.
TRAINING_BYTES = 20_000

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?;:,")] = True
_CODE_POINT = np.ones(256, bool)
_CODE_POINT[0x80:0xC0] = False


def _repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text the number of words inside a run of ``size`` words that the text has twice."""
    runs, at = windows(hashes, first, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(at))
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    start = np.flatnonzero(twice) + np.repeat(first[:-1] - at[:-1], np.diff(at))[twice]
    for k in range(size):
        covered[start + k] = True
    running = np.concatenate([[0], np.cumsum(covered)])
    return running[first[1:]] - running[first[:-1]]


@dataclass
class Lines:
    """The lines of several texts that hold a word: the text of each, its words, its features."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray
    first: np.ndarray
    repeated: np.ndarray


FEATURES = ("bias", "symbols", "capitals", "digits", "stops", "few words", "bar", "repeated", "long words", "no small letters")


def text_lines(texts: FlatText, word_starts: np.ndarray) -> Lines:
    """Split at newlines and describe every line that holds a word."""
    data = texts.data
    starts, ends, _ = texts.spans(data != 10)
    def total(flags):
        running = np.concatenate([[0], np.cumsum(flags)])
        return running[ends] - running[starts]
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    full = words > 0
    size = np.maximum(total(_CODE_POINT[data]), 1)
    hashes = texts.hasher()(starts, ends)
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    lower, upper = total(_LOWER[data]), total(_UPPER[data])
    columns = [total(_SYMBOLS[data]) / np.maximum(words, 1), upper / size, total(_DIGIT[data]) / size, total(_STOP[data]) / np.maximum(words, 1),
               words < 4, total(data == 124) > 0, np.zeros(len(starts)), size / np.maximum(words, 1) > 12, lower == 0]
    text, words, hashes = text[full], words[full], hashes[full]
    order = np.lexsort((np.arange(len(text)), hashes, text))
    again = np.zeros(len(text), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    features = np.column_stack([np.ones(len(text)), *(np.minimum(c[full].astype(float), 3.0) for c in columns)])
    features[:, FEATURES.index("repeated")] = again
    return Lines(text, words, features, np.searchsorted(text, np.arange(len(texts) + 1)), again)


@dataclass
class LineLabeller:
    """Weights of the field: ``emit`` per feature for content over boilerplate, ``move[i, j]``
    for label ``j`` after label ``i``. Label 1 is content."""

    emit: np.ndarray
    move: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        content = features @ self.emit
        return np.column_stack([np.zeros(len(content)), content])

    def content_lines(self, lines: Lines) -> np.ndarray:
        """Whether each line is content on the most likely path through its text."""
        if not len(lines.text):
            return np.zeros(0, bool)
        scores = self.scores(lines.features)
        begins = np.diff(lines.text, prepend=-1) != 0
        ends = np.diff(lines.text, append=-1) != 0
        steps = np.where(begins[:, None, None], 0.0, self.move) + scores[:, None, :]
        into = _running_best(steps, begins)[:, 0, :]
        back = np.where(ends[:, None, None], 0.0, self.move.T) + scores[:, None, :]
        out_of = _running_best(back[::-1], ends[::-1])[::-1, 0, :] - scores
        best = into + out_of
        return best[:, 1] >= best[:, 0]


def _running_best(steps: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Products under (max, +) of all matrices from the begin of each row's sequence to the row."""
    out, done, shift = steps.copy(), begins.copy(), 1
    while not done.all():
        open_ = np.flatnonzero(~done[shift:]) + shift
        left, right = out[open_ - shift], out[open_]
        joined = np.maximum(left[:, :, :1] + right[:, :1, :], left[:, :, 1:] + right[:, 1:, :])
        closed = done[open_ - shift]
        out[open_] = joined
        done[open_] = closed
        shift *= 2
    return out


def fit_labeller(texts: FlatText, good: np.ndarray, rounds: int = 200, pull: float = 1e-3,
                 stands_for: np.ndarray | None = None) -> LineLabeller:
    """Fit the field by gradient steps on the log-likelihood of the lines' labels.

    Only documents are labelled, so a line counts as content when its document is good and the
    line is not a repeated one, and as boilerplate otherwise. The lines of a text count
    ``stands_for`` times, by default once.
    """
    starts, _, _ = texts.words()
    lines = text_lines(texts, starts)
    labels = (good[lines.text] & ~lines.repeated).astype(int)
    lengths = np.diff(lines.first)
    by_length = np.argsort(-lengths, kind="stable")
    active = [int(np.searchsorted(-lengths[by_length], -t)) for t in range(int(lengths.max(initial=0)))]
    heads = lines.first[:-1][by_length]
    model = LineLabeller(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    if not len(labels):
        return model
    follows = np.diff(lines.text, prepend=-1) == 0
    second = np.flatnonzero(follows)
    times = np.ones(len(labels)) if stands_for is None else stands_for[lines.text]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (labels[second - 1], labels[second]), times[second])
    seen = np.concatenate([lines.features.T @ (times * labels), seen_moves.ravel()])
    mean, square = np.zeros_like(seen), np.zeros_like(seen)
    for turn in range(1, rounds + 1):
        scores = model.scores(lines.features)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        for t, n in enumerate(active):
            at = heads[:n] + t
            ahead[at] = scores[at] + (np.logaddexp(*(ahead[at - 1][:, i, None] + model.move[i] for i in (0, 1))) if t else 0)
        for t in range(len(active) - 2, -1, -1):
            at = heads[:active[t + 1]] + t
            later = scores[at + 1] + behind[at + 1]
            behind[at] = np.logaddexp(*(model.move[:, j] + later[:, j, None] for j in (0, 1)))
        joint = ahead + behind
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        content = np.exp(joint[:, 1] - total)
        pair = (ahead[second - 1][:, :, None] + model.move + (scores + behind)[second][:, None, :])
        moves = np.einsum("n,nij->ij", times[second], np.exp(pair - total[second][:, None, None]))
        weights = np.concatenate([model.emit, model.move.ravel()])
        slope = (seen - np.concatenate([lines.features.T @ (times * content), moves.ravel()])) / times.sum() - pull * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-9)
        model = LineLabeller(weights[:-4], weights[-4:].reshape(2, 2))
    return model


def trained_labeller(docs: DataFrame, labels: DataFrame) -> LineLabeller:
    """Fit on a fixed sample: the ``TRAINING_DOCUMENTS`` labelled documents of either quality
    whose ids hash lowest, among those of up to ``TRAINING_BYTES`` bytes. Each counts for as many
    labelled documents of any length as it stands for, so the fit does not lean towards the
    rarer quality as more documents are labelled. Without documents of both kinds every line
    counts as content."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    short = F.octet_length("text") <= TRAINING_BYTES
    ids = docs.where("text IS NOT NULL").select("doc_id", short.alias("_usable")).join(known, "doc_id")
    sample = labelled_sample(docs.where(short), ids, "quality", TRAINING_DOCUMENTS, F.col("_usable"))
    good = np.array([r.quality == 1 for r in sample], bool)
    if good.all() or not good.any():
        return LineLabeller(np.eye(1, len(FEATURES))[0], np.zeros((2, 2)))
    weights = sample_weights(good, np.array([r.n_labelled for r in sample], float))
    return fit_labeller(flat_text(pa.array([r.text for r in sample], pa.string())), good, stands_for=weights)


def quality_columns(texts: FlatText, model: LineLabeller) -> dict[str, np.ndarray]:
    """The counts, the content share and the verdict of each text."""
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    inside = np.zeros(len(texts.data) + 1, np.int64)
    inside[starts] += 1
    inside[ends] -= 1
    word_chars = texts.totals((np.cumsum(inside)[:-1] > 0) & _CODE_POINT[texts.data])
    n_repeat = _repeated_words(texts.hasher()(starts, ends), first)
    lines = text_lines(texts, starts)
    content = np.bincount(lines.text, lines.words * model.content_lines(lines), len(texts))
    share = np.divide(content, n_words, out=np.zeros(len(texts)), where=n_words > 0)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": texts.totals(_SYMBOLS[texts.data]),
            "n_dup_lines": np.bincount(lines.text, lines.repeated, len(texts)).astype(np.int64), "n_repeat_words": n_repeat,
            "base_failed": failed, "kept": ~failed & (share >= MIN_CONTENT_SHARE), "content_share": share}


def judge_quality(docs: DataFrame, model: LineLabeller) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the counts, ``base_failed``, ``kept`` and
    ``content_share``. A null or empty text has no words, fails and is not kept; other columns
    are ignored, and repeated rows are judged each."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = quality_columns(flat_text(batch.column("text")), model)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(v) for v in found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
               "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")


def keep_good_documents(docs: DataFrame, model: LineLabeller) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(quality_columns(flat_text(batch.column("text")), model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of the whole corpus."""
    docs = corpus_table(spark, root, "documents")
    return judge_quality(docs, trained_labeller(docs, corpus_table(spark, root, "labels")))
