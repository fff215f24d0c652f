"""Document quality by Bradley-Terry ranking of labelled pairs."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewater.llm.storage import stored
from tidewater.llm.texts import span_hashes, text_runs, words

#: Most labelled documents that the weights are fitted on, drawn by a hash of their ids; the cut follows from all.
SAMPLE = 20_000
#: Bins between 0 and 1 in which the labelled documents' scores are counted to find the cut.
BINS = 1 << 16
#: Preferred documents that each rejected one of the sample is compared with.
RIVALS = 20
#: A score at or above this means good quality.
GOOD = 0.7

_KINDS = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#$%&*+=@^_~\\/<>{}[]",
          "bar": b"|", "shout": b"!", "point": b".,;:?'\"()-"}
FEATURES = (*_KINDS, "symbol_words", "bare_words", "same_as_last", "same_as_third_last", "long_words", "short_text")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of certain characters and words in each text, one row a text; all 0 without words."""
    starts, ends, index = words(data, offsets)
    count = np.maximum(np.diff(index), 1)
    letters = np.maximum(np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[index]), 1)
    hashes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(count)), np.diff(index))

    def share(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[index]) / count

    def repeats(back: int) -> np.ndarray:
        same = np.zeros(len(hashes), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
        return share(same)

    columns, odd = [], np.zeros(len(data) + 1, np.int64)
    for name, members in _KINDS.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        total = np.concatenate([[0], np.cumsum(table[data])])
        columns.append(np.diff(total[offsets]) / letters)
        if name != "point" and name != "capital" and name != "digit":
            odd += total
    marks = odd[ends] - odd[starts]
    columns += [share(marks > 0), share(marks == ends - starts), repeats(1), repeats(3), share(ends - starts > 30),
                (np.diff(index) > 0) / (1 + np.diff(index))]
    return np.column_stack(columns)


@F.arrow_udf(ArrayType(DoubleType()))
def features(text: pa.Array) -> pa.Array:
    """The ``FEATURES`` of each text."""
    found = [text_features(data, offsets) for _, _, data, offsets in text_runs(text)]
    flat = np.concatenate([np.zeros(0), *(f.ravel() for f in found)])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(FEATURES)), pa.int32()), pa.array(flat))


@dataclass
class Ranking:
    """A linear score whose cut between good and poor lies at ``GOOD``."""

    weights: np.ndarray
    cut: float

    def total(self, found: Column) -> Column:
        """Weighted sum of a column of features, on the scale of ``cut``."""
        return sum((F.get(found, F.lit(i)) * weight for i, weight in enumerate(self.weights.tolist())), F.lit(0.0))

    def score(self, found: Column) -> Column:
        """Score from 0 to 1 of a column of features."""
        return 1 / (1 + F.exp(-(self.total(found) - self.cut + float(np.log(GOOD / (1 - GOOD))))))


def best_cut(lows: np.ndarray, highs: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The cut between two bins of scores that tells the labels apart best, in the middle of the gap there.

    The bins ascend; each has its lowest and highest score and how many good and poor texts it holds.
    """
    if len(lows) == 1:
        return float(lows[0])
    # Balanced accuracy of a cut above each bin.
    worth = np.cumsum(poor) / poor.sum() - np.cumsum(good) / good.sum()
    at = int(np.argmax(worth[:-1]))
    return float((highs[at] + lows[at + 1]) / 2)


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> Ranking:
    """Learn scores from pairs of a good and a poor text: the chance that the good one wins is the logistic function
    of the difference of their scores.

    The cut is the one that suits the given texts best. With labels of one kind only, all texts score alike, above the cut
    if that kind is good.
    """
    if not good.any() or good.all():
        return Ranking(np.zeros(len(FEATURES)), 1.0 if len(good) and not good.any() else -1.0)
    draw = np.random.default_rng(seed)
    scale = rows.std(axis=0) + 1e-3
    winners, losers = rows[good] / scale, rows[~good] / scale
    beaten = np.repeat(np.arange(len(losers)), RIVALS)
    gaps = winners[draw.integers(len(winners), size=len(beaten))] - losers[beaten]
    weights = np.zeros(rows.shape[1])
    for _ in range(30):  # Newton's method on the penalised logistic loss
        lose = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = gaps.T @ lose / len(gaps) - 1e-3 * weights
        bend = (gaps * (lose * (1 - lose))[:, None]).T @ gaps / len(gaps) + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights /= scale
    scores, place = np.unique(rows @ weights, return_inverse=True)
    return Ranking(weights, best_cut(scores, scores, np.bincount(place[good], minlength=len(scores)),
                                     np.bincount(place[~good], minlength=len(scores))))


def stored_features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of each document."""
    return stored(documents.select(F.col("doc_id").cast("bigint"), features(F.col("text").cast("string"))
                                   .alias("features")), "quality-features")


def learn(found: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Ranking:
    """Learn a ranking from the labelled ones among the stored features: its weights from a sample, its cut from all."""
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").cast("bigint"), (F.col("quality") == 1).alias("good"))
    share = min(1.0, sample / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sorted(found.join(drawn, "doc_id").collect())
    model = fit(np.array([r["features"] for r in rows]).reshape(len(rows), len(FEATURES)),
                np.array([r["good"] for r in rows], bool))
    if share == 1 or not model.weights.any():
        return model
    # The score's steps are finest around the sample's cut.
    bins = (found.join(known, "doc_id")
            .select("good", model.total(F.col("features")).alias("total"),
                    F.floor(model.score(F.col("features")) * BINS).alias("bin"))
            .groupBy("bin").agg(F.min("total"), F.max("total"), F.count_if("good"), F.count_if(~F.col("good"))))
    _, lows, highs, good, poor = np.array(sorted(map(tuple, bins.collect()))).T
    return replace(model, cut=best_cut(lows, highs, good, poor))


def quality_scores(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score every text from 0 to 1, higher where good quality is likelier; at ``GOOD`` or above it counts as good.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor) of documents to learn from; null labels are ignored. The
    driver receives the features of at most about ``sample`` of them, and counts of all their scores by bin. Null and empty texts get a score too. Returns
    ``doc_id``, ``score`` and ``predicted``, one row for each row of ``documents``.
    """
    found = stored_features(documents)
    score = learn(found, labels, sample).score(F.col("features"))
    return found.select("doc_id", score.alias("score"), (score >= GOOD).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as poor quality, each row judged by its own text."""
    model = learn(stored_features(documents), labels)
    return documents.where(model.score(features(F.col("text").cast("string"))) >= GOOD)
