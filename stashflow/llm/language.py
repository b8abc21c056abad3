"""Language identification in two steps: the language family first, then the language in it.

Texts are counted as hashed three-byte strings of their lower-cased UTF-8. One
linear support vector machine per family says how much a text looks like that
family. Inside the winning family, one machine per pair of languages votes.
Machines are trained with NumPy on a bounded sample: at most ``per_language``
labelled texts of each language, picked by a hash of the id (16 KB each on the driver).

Defined results: ``und`` with score 0 for texts without a letter and for null
texts. Languages missing from ``FAMILIES`` are a family of their own. Labelled
texts may repeat; null labels are not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

UNKNOWN = "und"
PER_LANGUAGE = 300
DIMENSIONS = 4096
#: Bytes of a text counted at once.
BLOCK = 1 << 20
#: Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
}


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes.split()), language)


def trigram_counts(text: str) -> np.ndarray:
    """Hashed three-byte counts of a whole text, of length 1."""
    data, out = text.lower().encode(), np.zeros(DIMENSIONS)
    for at in range(0, max(len(data) - 2, 0), BLOCK):
        part = np.frombuffer(data, np.uint8, min(BLOCK + 2, len(data) - at), at).astype(np.uint32)
        code = part[:-2] * np.uint32(65536) + part[1:-1] * np.uint32(256) + part[2:]
        out += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return (out / (np.linalg.norm(out) or 1.0)).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 200) -> np.ndarray:
    """Weights and bias (last) of a linear machine with squared hinge loss; ``y`` is -1 or 1.

    Both classes weigh the same. Accelerated gradient steps of a fixed size.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    weight = np.where(y > 0, 1 / max((y > 0).sum(), 1), 1 / max((y < 0).sum(), 1)) * cost
    step = 1 / (1 + 2 * 2 * weight.sum())  # every row has squared length 2
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead.astype(np.float32)))
        new = ahead - step * (ahead - 2 * (weight * y * slack).astype(np.float32) @ x)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    family_weights: dict[str, np.ndarray]
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure the weakest of its decisions is, from 0 to 1."""
        if not text or not self.families or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        x = np.append(trigram_counts(text), 1.0)
        margin = {f: float(x @ w) for f, w in self.family_weights.items()}
        family = max(margin, key=margin.get) if margin else next(iter(self.families))
        votes, least = dict.fromkeys(self.families[family], 0), {}
        for a, b in combinations(self.families[family], 2):
            m = float(x @ self.pair_weights[a, b])
            winner = a if m >= 0 else b
            votes[winner] += 1
            least[winner] = min(least.get(winner, np.inf), abs(m))
        best = max(votes, key=votes.get)
        surest = min(margin.get(family, np.inf), least.get(best, np.inf))
        return best, float(1 / (1 + np.exp(-4 * min(surest, 50.0))))


def train_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of all languages in ``lang_col``."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("pick"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("pick").alias("n")).collect()}
    if not sizes:
        return LanguageModel({}, {}, {})
    # Thin out frequent languages by hash before ranking, so that the ranking sorts few rows.
    bound = F.create_map(*[F.lit(v) for lang, n in sizes.items()
                           for v in (lang, min(1.0, 2 * (per_language + 50) / max(n, 1)))])
    thin = rows.filter(F.pmod("pick", F.lit(1 << 30)) < F.element_at(bound, F.col("lang")) * (1 << 30))
    thin = thin.groupBy("lang", "pick").agg(F.min("text").alias("text"))  # a repeated id counts once
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    chosen = thin.withColumn("rank", rank).filter(F.col("rank") <= per_language)

    @F.arrow_udf(T.BinaryType())
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_counts(t.as_py()).tobytes() for t in texts], pa.binary())

    found = chosen.select("lang", counted("text").alias("x")).collect()
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in found])
    lang = np.array([r["lang"] for r in found])
    families: dict[str, list[str]] = {}
    for name in sorted(sizes):
        families.setdefault(family_of(name), []).append(name)
    of = np.array([family_of(name) for name in lang])
    family_weights = {f: train_svm(x, np.where(of == f, 1, -1)) for f in families} if len(families) > 1 else {}
    pair_weights = {}
    for names in families.values():
        for a, b in combinations(names, 2):
            held = (lang == a) | (lang == b)
            pair_weights[a, b] = train_svm(x[held], np.where(lang[held] == a, 1, -1))
    return LanguageModel(families, family_weights, pair_weights)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column."""
    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang_pred", "score"])

    return predict(text)
