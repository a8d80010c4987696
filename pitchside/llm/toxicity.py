"""Scores documents for toxicity with a classifier that is trained by weak supervision.

Voters: the words, and the beginnings of one word or of several, that occur in far more toxic than clean
documents each vote "toxic" where they occur; a few fixed patterns vote as well. The human label, where there is
one, is one more voter that may err.

Label model: a document is toxic or clean, unseen, and each voter, people included, fires with its own rate in either class.
Expectation maximisation estimates the rates, how correlated the voters are within the classes (a word and its own
beginning say little on top of each other), and how far their sum can be trusted. Documents without a label
take part: the voters label them.

Classifier: a logistic regression on the voters' marks, without the human label, is fitted to the label
model's posterior on labelled and unlabelled documents, and alone scores texts.

Everything is fitted on at most about ``sample`` labelled and ``unlabelled`` other documents, chosen by a hash of their
ids; all documents are scored, over their whole texts.

Rows and values: NULL and empty texts have no marks and get the score of a text without any. Rows are scored
one by one, whatever their ids. Labels that are NULL, or of unknown documents, are ignored, and
documents without an id are not learned from. Without labelled documents every score is 0.5. Results have fixed columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.decontamination import words_of
from pitchside.llm.storage import materialise

#: Beginnings of words that can be voters, in bytes.
STEMS = (4, 5, 6, 7)
#: Patterns that can be voters: shouting, pleading punctuation, masked letters.
PATTERNS = (rb"(?:\b[A-Z]{3,}\b\W+){3}", rb"[!?]{3}", rb"[A-Za-z][*@]{2,}[A-Za-z]")
#: Least number of toxic documents that a voter must occur in, and how many times more often than in clean ones.
SUPPORT, RATIO = 3, 20.0


def stem_marks(stems: list[bytes]) -> set[bytes]:
    """Marks of the beginnings of a text's different words: each, and with a plus those of several words."""
    counts = Counter(stems)
    return counts.keys() | {s + b"+" for s, n in counts.items() if n > 1}


def marks_of(text: bytes | None) -> set[bytes]:
    """All possible marks of a text: its words, with a space at the end, and their beginnings."""
    words = set(words_of(text))
    return {w + b" " for w in words}.union(*(stem_marks([w[:n] for w in words if len(w) >= n]) for n in STEMS))


@dataclass
class Model:
    """Voters and their weights in the classifier."""

    marks: dict[bytes, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(PATTERNS)))
    intercept: float = 0.0

    def __post_init__(self):
        self.whole = {m[:-1] for m in self.marks if m[-1:] == b" "}
        stems = {m.rstrip(b"+") for m in self.marks if m[-1:] != b" "}
        self.stems = {n: {s for s in stems if len(s) == n} for n in STEMS}

    def votes(self, text: bytes | None) -> list[int]:
        """The numbers of the voters that fire; patterns come last."""
        if not text:
            return []
        words = set(words_of(text))
        found = {w + b" " for w in self.whole & words}
        for n, stems in self.stems.items():
            found |= self.marks.keys() & stem_marks([s for w in words if (s := w[:n]) in stems])
        return [self.marks[m] for m in found] + [len(self.marks) + i for i, p in enumerate(PATTERNS) if re.search(p, text)]

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[self.votes(text)].sum(), -500, 500))))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The posterior probability that each document is toxic, from 0/1 ``votes`` (documents x voters) and
    human ``labels``: 1, 0, or -1 where there is none."""
    labelled, toxic = labels >= 0, labels == 1
    posterior = np.where(toxic, 0.95, np.where(labelled, 0.02, toxic.sum() / labelled.sum()))
    usual = votes.mean(axis=0) / 2 + 1e-3
    for _ in range(rounds):
        classes = np.array([1 - posterior, posterior])
        rate = (classes @ votes + usual) / (classes.sum(axis=1)[:, None] + 0.5)
        # People are taken to be right in nine of ten cases until the other voters tell more.
        human = ((classes * toxic).sum(axis=1) + (1, 9)) / ((classes * labelled).sum(axis=1) + 10)
        # Correlation that is left within the classes.
        rest = votes - (classes.T @ rate).astype(votes.dtype)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        related = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        evidence = np.log(rate[1] / rate[0]) - np.log((1 - rate[1]) / (1 - rate[0]))
        total = votes @ (evidence / np.sqrt(np.maximum(related.sum(axis=1), 1)))
        total /= total.std() + 1e-9
        trust, base = logistic_regression(total[labelled, None], posterior[labelled], penalty=1e-3)
        odds = trust * total + base
        odds += np.where(toxic, np.log(human[1] / human[0]), np.where(labelled, np.log((1 - human[1]) / (1 - human[0])), 0))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def logistic_regression(marks: np.ndarray, target: np.ndarray, penalty: float = 0.03, rounds: int = 50) -> np.ndarray:
    """Weights and, last, the intercept, for probabilities ``target``, by Newton's method."""
    x = np.column_stack([marks, np.ones(len(marks))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _counted(candidates: set[bytes] | None):
    """Documents of each class that a mark occurs in, summed over a task. Without candidates, only toxic ones."""
    def run(batches):
        import pandas as pd
        counts = Counter(), Counter()
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                if toxic or candidates is not None:
                    marks = marks_of(text)
                    counts[toxic].update(marks if candidates is None else marks & candidates)
        names = list(counts[0] | counts[1])
        yield pd.DataFrame({"mark": names, "clean": [counts[0][m] for m in names], "toxic": [counts[1][m] for m in names]})
    return run


def train(documents: DataFrame, labels: DataFrame, *, sample: int = 20_000, unlabelled: int = 10_000, voters: int = 400, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fits a :class:`Model` to ``documents``, of which ``labels`` marks some 0 or 1."""
    some = lambda column, share: F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(share * 1_000_000)
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id IS NOT NULL")
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    # Both samples are of bounded size, so every executor can hold their ids.
    chosen = materialise(labels.where(some("id", sample / max(labels.count(), sample))), "chosen-labels")
    known = materialise(documents.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled-sample")
    others = documents.where(some("id", unlabelled / max(documents.count(), unlabelled)))
    others = others.join(labels, "id", "left_anti").select("text", F.lit(-1).alias("toxic"))

    def counts(candidates):
        return (known.mapInPandas(_counted(candidates), "mark binary, clean long, toxic long")
                .groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= SUPPORT))

    size = dict(known.groupBy("toxic").count().collect())
    if not size:
        return Model()
    rates = [(bytes(m), (t + 0.5) / (size.get(1, 0) + 1), (c + 0.5) / (size.get(0, 0) + 1))
             for m, c, t in counts({bytes(r[0]) for r in counts(None).select("mark").collect()}).collect()]
    rates = sorted((-np.sqrt(t) * np.log(t / c), m) for m, t, c in rates if t > RATIO * c)[:voters]
    model = Model({m: i for i, (_, m) in enumerate(rates)})

    def cast(batches):
        import pandas as pd
        for rows in batches:
            yield pd.DataFrame({"votes": [model.votes(t) for t in rows["text"]], "toxic": rows["toxic"]})

    rows = known.union(others).mapInPandas(cast, "votes array<int>, toxic int").collect()
    votes, human = np.zeros((len(rows), len(model.marks) + len(PATTERNS)), np.float32), np.array([r.toxic for r in rows])
    for i, r in enumerate(rows):
        votes[i, r.votes] = 1
    fitted = logistic_regression(votes, label_model(votes, human))
    return Model(model.marks, fitted[:-1], float(fitted[-1]))


def score_documents(documents: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for every row."""
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([model.score(t) for t in batch.column("text").to_pylist()], pa.float64())],
                                             ["doc_id", "score"])
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def remove_toxic(documents: DataFrame, model: Model, threshold: float = 0.7, *, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    position = documents.columns.index(text_col)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            texts = batch.column(position).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(t) < threshold for t in texts], pa.bool_()))
    return documents.mapInArrow(run, documents.schema)
