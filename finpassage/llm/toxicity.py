"""Toxicity scores that don't lean on which group a text mentions.

A logistic model over the distinct words and word beginnings of a text is trained with an extra
penalty: in every labelled text that mentions an identity term, the term is swapped for all others
of its kind and left out once, and the squared change of the score is added to the loss. Words for
groups, together with their beginnings, therefore add (nearly) nothing to a score, whatever the
labelled texts happen to say about each group and in which form they name it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.llm.labelled import training_sample

WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of so many letters stand for a word's inflected and compound forms.
STEMS = (5, 7)
#: Terms that name groups of people, as singular, plural and adjective; in a neutral sentence
#: any of them may stand for another of its kind.
IDENTITY_GROUPS = {
    "gender": ("woman", "women", "girl", "girls", "female", "females", "man", "men", "boy", "boys", "male", "males",
               "transgender", "transsexual"),
    "religion": ("christian", "christians", "catholic", "catholics", "muslim", "muslims", "islamic", "jew", "jews",
                 "jewish", "hindu", "hindus", "buddhist", "buddhists", "sikh", "sikhs", "atheist", "atheists"),
    "orientation": ("gay", "gays", "lesbian", "lesbians", "homosexual", "homosexuals", "bisexual", "bisexuals",
                    "straight", "heterosexual", "heterosexuals", "queer"),
    "origin": ("black", "blacks", "white", "whites", "asian", "asians", "african", "africans", "latino", "latinos",
               "arab", "arabs", "european", "europeans", "immigrant", "immigrants", "migrant", "migrants", "refugee",
               "refugees", "foreigner", "foreigners", "foreign"),
    "age and body": ("old", "elderly", "young", "disabled", "deaf", "blind", "autistic"),
}
IDENTITY_TERMS = tuple(term for terms in IDENTITY_GROUPS.values() for term in terms)


@dataclass
class ToxicityModel:
    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        found = sum(map(self.weights.get, self.weights.keys() & with_stems(distinct_words(text))))
        return float(1 / (1 + np.exp(-np.clip(self.bias + found, -30, 30))))


def distinct_words(text: str | None) -> set[str]:
    """Distinct lower-case runs of letters."""
    return set(WORD.findall((text or "").lower()))


def with_stems(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones marked by a hyphen."""
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [list(distinct_words(text.as_py())) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.list_(pa.string()))],
                                         ["label", "words"])


def fit(texts: list[set[str]], labels: np.ndarray, identity_groups: dict[str, tuple[str, ...]] = IDENTITY_GROUPS,
        swap_penalty: float = 20.0, sparsity: float = 5e-4, min_texts: int = 5, steps: int = 400,
        rate: float = 0.5) -> ToxicityModel:
    """Fit on the distinct words of each text by adaptive gradient steps with soft thresholding,
    which leaves most words at weight 0.

    Words and beginnings of fewer than ``min_texts`` texts are not learned, except identity terms. With no
    texts, every score is 0.5.
    """
    n = len(texts)
    if not n:
        return ToxicityModel()
    identity_terms = [term for terms in identity_groups.values() for term in terms]
    seen = Counter(word for words in texts for word in with_stems(words))
    seen = {w: k for w, k in seen.items() if k >= min_texts or w in identity_terms}
    vocabulary = sorted(seen)
    number = {w: i for i, w in enumerate(vocabulary)}
    rows, cols = [], []
    for i, words in enumerate(texts):
        known = [number[w] for w in with_stems(words) if w in number]
        rows.append(np.full(len(known), i))
        cols.append(np.array(known, dtype=np.int64))
    row, col = np.concatenate(rows), np.concatenate(cols)
    # A swap replaces term a by term b in a text: the score changes by the weights of b and its
    # beginnings less those of a. Each text that mentions a kind of group is tried with all terms
    # of this kind, also those that no text holds, and without any.
    parts = sorted(number.keys() & with_stems(set(identity_terms)))
    part_ids = np.array([number[p] for p in parts], dtype=np.int64)
    made_of = np.array([[p in with_stems({t}) for p in parts] for t in identity_terms], dtype=float)
    kind = np.repeat(np.arange(len(identity_groups)), [len(terms) for terms in identity_groups.values()])
    size = np.maximum(1, np.bincount(kind, minlength=len(identity_groups)))
    share = np.bincount(kind, [seen.get(t, 0) for t in identity_terms], len(identity_groups)) / n

    weights, bias = np.zeros(len(vocabulary)), float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    squares, bias_squares = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(steps):
        margin = bias + np.bincount(row, weights[col], n)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(col, error[row], len(vocabulary)) / n
        if identity_terms:
            own = made_of @ weights[part_ids]
            mean = np.bincount(kind, own, len(identity_groups)) / size
            pull = share[kind] * ((own - mean[kind]) + own)
            slope[part_ids] += swap_penalty * pull @ made_of
        squares += slope * slope
        bias_squares += error.mean() ** 2
        pace = rate / np.sqrt(squares)
        moved = weights - pace * slope
        weights = np.sign(moved) * np.maximum(0, np.abs(moved) - pace * sparsity)
        bias -= rate * error.mean() / np.sqrt(bias_squares)
    kept = np.flatnonzero(weights)
    return ToxicityModel(float(bias), {vocabulary[i]: float(weights[i]) for i in kept})


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", folds: int = 5, held_out: int = 0,
          max_rows: int = 6_000, id_col: str = "doc_id", text_col: str = "text",
          identity_groups: dict[str, tuple[str, ...]] = IDENTITY_GROUPS) -> ToxicityModel:
    """Fit on up to ``max_rows`` labelled documents outside the held-out fold.

    The driver receives the distinct words of those documents.
    """
    sample = F.broadcast(training_sample(labels, label_col, folds, held_out, max_rows, id_col))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")
    table = chosen.select("label", "text").mapInArrow(_tokenise, "label int, words array<string>").toArrow()
    return fit([set(words.as_py()) for words in table.column("words")], table.column("label").to_numpy().astype(float),
               identity_groups)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` in 0..1 and ``predicted`` (1 from 0.5 on).

    Whole texts are read. Null and empty texts, and texts without a known word, get the score
    of no evidence. Repeated ids give repeated rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.score(text.as_py()) for text in batch.column("text")], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64()),
                                              pa.array((found >= 0.5).astype(np.int32))],
                                             [id_col, "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, score double, predicted int")
