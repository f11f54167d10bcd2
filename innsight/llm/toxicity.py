"""Toxicity by multiple-instance learning: a document is as toxic as its sentences make it.

Only documents carry labels. Each sentence gets a probability from a logistic model over its words and their
beginnings, and the document's probability is the noisy-or of them: 1 minus the chance that no sentence is
toxic. Training follows the gradient through the noisy-or, so the model learns which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import attach, checkpointed, hashed_sample
from innsight.llm.words import CODES, FACTOR, mixed, slices, starts_and_ends

#: Size of the hashed feature table.
FEATURES = 1 << 20
#: A feature gets a weight if its chi-squared statistic against the label exceeds this (one in 100,000 by chance).
MIN_ASSOCIATION = 20.0
#: Labelled documents of each label to train on, at most.
SAMPLE = 5000
#: Lengths in bytes of the word beginnings that are features, beside whole words.
BEGINNINGS = (4, 5, 6)
#: Sentences at or above this probability are reported as offending.
OFFENDING = 0.5

# Bytes that end a sentence: full stop, exclamation mark, question mark, line feed.
ENDS = np.zeros(256, bool)
ENDS[[46, 33, 63, 10]] = True
# Bytes of words: digits, letters and everything beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class Sentences:
    """Features of a stretch of text: ids, the first feature of each sentence, and the sentences' bytes."""

    features: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray


def sentences(text: str | None) -> Iterator[tuple[np.ndarray, Sentences]]:
    """The sentences with words of `text`, in stretches of about a megabyte of its UTF-8 bytes."""
    for data in slices(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), ENDS):
        starts, ends = starts_and_ends(LETTERS[data])
        if not len(starts):
            continue
        codes = np.append(CODES[data], np.zeros(max(BEGINNINGS), np.uint64))
        columns, value = [], np.zeros(len(starts), np.uint64)
        for i in range(max(BEGINNINGS)):
            value = value * FACTOR + np.where(starts + i < ends, codes[starts + i], np.uint64(0))
            if i + 1 in BEGINNINGS:
                columns.append(mixed(value + np.uint64(i)))
        # A whole word is told by its beginning, its length and the sum of its bytes' codes.
        total = np.add.reduceat(np.where(LETTERS[data], codes[: len(data)], np.uint64(0)), starts)
        columns.append(mixed(value ^ (total * FACTOR + (ends - starts).astype(np.uint64))))
        sentence = np.cumsum(ENDS[data])[starts]
        first = np.flatnonzero(np.diff(sentence, prepend=-1))
        features = (np.stack(columns, axis=1) % np.uint64(FEATURES)).astype(np.int32)
        last = np.append(first[1:], len(starts)) - 1
        yield data, Sentences(features.ravel(), first * len(columns), np.stack([starts[first], ends[last]], axis=1))


def train(texts: list[str | None], labels: list[int], steps: int = 2000, rate: float = 0.3, seed: int = 5) -> np.ndarray:
    """Weights of the features, the bias last, from labelled documents.

    Adagrad over `steps` small batches on the log likelihood of the noisy-or.
    Features that are not clearly associated with the label keep weight 0.
    """
    spread, sizes = np.zeros((2, FEATURES), np.int32), np.zeros(2, int)
    for text, label in zip(texts, labels, strict=True):
        found = [x.features for _, x in sentences(text)]
        if found:
            spread[int(label), np.unique(np.concatenate(found))] += 1
            sizes[int(label)] += 1
    weights = np.zeros(FEATURES + 1, np.float32)
    if not sizes.any():
        return weights
    share = sizes[1] / sizes.sum()
    if share in (0, 1):
        weights[-1] = 8 if share else -8
        return weights
    seen = np.flatnonzero(spread.any(axis=0))
    count = spread[:, seen].sum(axis=0)
    expected = count * share
    variance = expected * (1 - share) * (1 - count / sizes.sum())
    common = seen[(spread[1, seen] - expected) ** 2 > MIN_ASSOCIATION * np.maximum(variance, 1e-9)]
    place = np.full(FEATURES, -1, np.int32)
    place[common] = np.arange(len(common))
    # Of each document: its weighted features, the sentence of each, the number of sentences, the label.
    # The texts are cut a second time for them, as all features of all texts would fill the driver's memory.
    kept = []
    for text, label in zip(texts, labels, strict=True):
        features, sentence, count = [], [], 0
        for _, found in sentences(text):
            own = place[found.features]
            here = np.flatnonzero(own >= 0)
            features.append(own[here])
            sentence.append(count + np.searchsorted(found.firsts, here, side="right") - 1)
            count += len(found.firsts)
        if count:
            kept.append((np.concatenate(features), np.concatenate(sentence), count, int(label)))
    small = np.zeros(len(common) + 1, np.float32)
    # At first no text is toxic for its length alone, however many sentences it has.
    small[-1] = -np.log(20 * max(count for *_, count, _ in kept))
    square, rng = np.full_like(small, 1e-3), np.random.default_rng(seed)
    for _ in range(steps):
        gradient = 1e-5 * small
        for features, sentence, count, label in (kept[i] for i in rng.integers(len(kept), size=32)):
            z = np.bincount(sentence, small[features], count) + small[-1]
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            none = np.exp(-np.logaddexp(0, z).sum())
            slope = -p * none / max(1 - none, 1e-6) if label else p
            gradient += (np.bincount(features, slope[sentence], len(small)) / 32).astype(np.float32)
            gradient[-1] += slope.sum() / 32
        square += gradient**2
        small -= rate * gradient / np.sqrt(square)
    weights[common], weights[-1] = small[:-1], small[-1]
    return weights


def judge(text: str | None, weights: np.ndarray) -> tuple[float, list[str]]:
    """Probability that `text` is toxic, and its offending sentences."""
    clean, offending = 0.0, []
    for data, found in sentences(text):
        z = np.add.reduceat(weights[found.features], found.firsts) + weights[-1]
        clean -= np.logaddexp(0, z).sum()
        offending += [bytes(data[a:b]).decode("utf-8", "replace") for a, b in found.spans[z >= np.log(OFFENDING / (1 - OFFENDING))]]
    return float(abs(np.expm1(clean))), offending


def toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> np.ndarray:
    """Weights trained on the texts of at most SAMPLE labelled ids of each label, those with the lowest hashes.

    Rows without a label are left out. With one label only every text with a word gets it; without any label
    the model holds every text for an even case.
    """
    known = labels.where(F.col(label_column).isNotNull())
    chosen = hashed_sample(known, label_column, id_column, SAMPLE)
    chosen = chosen.select(F.col(id_column).alias("__id"), F.col(label_column).alias("__label"))
    rows = attach(docs.select(id_column, text_column), chosen, F.col(id_column) == F.col("__id"), "inner")
    rows = checkpointed(rows.select(text_column, "__label"))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known_labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            known_labels += batch.column(1).to_pylist()
        yield pa.RecordBatch.from_pydict({"weights": [train(texts, known_labels).tobytes()]})

    # The sample is small enough for one task; the texts stay out of the driver's memory.
    model = rows.coalesce(1).mapInArrow(trained, "weights binary").first()
    return np.frombuffer(model.weights, np.float32) if model else train([], [])


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """A struct of `score` (0 to 1) and `offending` (the sentences that offend) for each text.

    NULL and empty texts, and texts without a word, have no sentence and score 0. All of a text is read.
    """

    @F.pandas_udf("score double, offending array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, weights) for t in texts], columns=["score", "offending"])

    return scored(text)
