"""Language identification: first the family, then one-versus-one support vector machines inside it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.hashing import as_bytes, grams
from driftlens.llm.training import fit, sample
from driftlens.session import ship_package

# Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
PER_LANGUAGE = 1_000
FEATURES = 4_096
UNKNOWN = "und"

_IDENTITY = np.arange(256, dtype=np.uint64) + np.uint64(1)


def family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def features(texts: list[str]) -> np.ndarray:
    """Hashed three-byte grams of letters, one unit vector per text; square roots damp frequent ones."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        data = as_bytes(f" {text.lower()} ")
        data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, np.uint8(32))
        data = data[(data != 32) | np.concatenate([[True], data[:-1] != 32])]
        row[:] = np.sqrt(np.bincount((grams(_IDENTITY[data], 3) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES))
        row /= max(1e-9, np.sqrt(np.dot(row, row)))
    return out


def support_vectors(x: np.ndarray, y: np.ndarray, rounds: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine for targets +1 and -1 (squared hinge, accelerated descent, last weight: bias)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * y * balance
        new = ahead - 0.25 * (ridge * ahead - 2 * (slack @ x))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def _train(table: pa.Table) -> dict[str, np.ndarray]:
    langs = np.array(table["lang"].to_pylist())
    x = features([t or "" for t in table["text"].to_pylist()])
    families = np.array([family(x) for x in langs])
    model = {}
    for group, labels in [("", families), *((f, np.where(families == f, langs, "")) for f in np.unique(families))]:
        names = np.array([n for n in np.unique(labels) if n])
        model[f"names:{group}"] = names
        model[f"pairs:{group}"] = np.array([
            support_vectors(x[(labels == a) | (labels == b)], np.where(labels[(labels == a) | (labels == b)] == a, 1, -1).astype(np.float32))
            for i, a in enumerate(names) for b in names[i + 1 :]
        ], np.float32).reshape(-1, FEATURES + 1)
    return model


def _vote(model: dict, group: str, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winner of every pair's vote and its certainty; equal votes go to the larger margins."""
    names, pairs = model[f"names:{group}"], model[f"pairs:{group}"]
    if len(names) == 1:
        return np.repeat(names, len(x)), np.ones(len(x))
    margins = x @ pairs[:, :-1].T + pairs[:, -1]
    certain = 1 / (1 + np.exp(-4 * margins.astype(np.float64)))
    votes, sure = np.zeros((len(x), len(names))), np.ones((len(x), len(names)))
    k = 0
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            for side, p in ((i, certain[:, k]), (j, 1 - certain[:, k])):
                votes[:, side] += (p >= 0.5) + p / (2 * len(names))
                sure[:, side] = np.minimum(sure[:, side], p)
            k += 1
    best = votes.argmax(1)
    return names[best], sure[np.arange(len(x)), best]


def _predict(model: dict):
    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model and any(map(str.isalpha, t))]
            for at in range(0, len(known), 256):
                rows = np.array(known[at : at + 256])
                x = features([texts[i] for i in rows])
                groups, sure = _vote(model, "", x)
                for group in np.unique(groups):
                    own = groups == group
                    langs[rows[own]], inside = _vote(model, group, x[own])
                    scores[rows[own]] = sure[own] * inside
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores)], [*batch.schema.names[:-1], "lang_pred", "score"])

    return run


def identify(documents: DataFrame, labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``documents`` (doc_id, text).

    The model learns from about ``per_language`` texts of each language of ``labelled`` (text, lang),
    whole texts throughout.  A text without letters, null or not, is ``und`` with score 0, and so is
    everything if no row is labelled.  Repeated rows each get their row; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    model = fit(sample(labelled.select("text", "lang"), "lang", per_language, "text"), _train)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_predict(model), f"doc_id {id_type}, lang_pred string, score double")
