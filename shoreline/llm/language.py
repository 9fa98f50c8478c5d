"""Language identification with a convolutional network over bytes.

A text is lower-cased, encoded as UTF-8 and cut into fixed-length windows that cover all
of it.  Filters of several widths slide over byte embeddings, max pooling keeps each
filter's strongest response in a window, and a softmax layer gives language
probabilities.  A text's score for a language is its mean over the windows, weighted by
their bytes.  The network is trained here, in numpy, on a bounded sample.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import slices

UNKNOWN = "und"
#: Labelled texts per language that a model is trained on, at most.
SAMPLE_PER_LANGUAGE = 1500


@dataclass
class ByteConvNet:
    """Multi-width byte filters, max pooling and softmax."""

    languages: list[str]
    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters: int = 16
    embedding: int = 8
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        rng = np.random.default_rng(7)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"bytes": rng.normal(0, 0.5, (256, self.embedding)).astype(np.float32)}
        self.weights["bytes"][0] = 0
        for w in self.widths:
            self.weights[f"filter{w}"] = draw(w * self.embedding, self.filters)
            self.weights[f"bias{w}"] = np.zeros(self.filters, np.float32)
        self.weights["out"] = draw(len(self.widths) * self.filters, len(self.languages))
        self.weights["bias"] = np.zeros(len(self.languages), np.float32)

    def windows(self, text: str) -> np.ndarray:
        """All bytes of the text in rows of ``window``, the last one filled with zeros."""
        raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        out = np.zeros((max(1, -(-len(raw) // self.window)), self.window), np.uint8)
        out.reshape(-1)[:len(raw)] = raw
        return out

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        embedded = self.weights["bytes"][x]
        pooled, seen = [], []
        for w in self.widths:
            patches = np.lib.stride_tricks.sliding_window_view(embedded, w, 1).transpose(0, 1, 3, 2)
            patches = patches.reshape(len(x), -1, w * self.embedding)
            response = patches @ self.weights[f"filter{w}"]
            at = response.argmax(1) if self._training else None
            pooled.append(response.max(1) + self.weights[f"bias{w}"])
            seen.append((patches, at))
        return np.maximum(np.concatenate(pooled, 1), 0), seen

    _training = False

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self._pooled(x)[0] @ self.weights["out"] + self.weights["bias"]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 700, batch: int = 128, rate: float = 0.004) -> None:
        """Adam on the cross-entropy of labelled windows."""
        rng = np.random.default_rng(11)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self._training = True
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            hidden, seen = self._pooled(x[rows])
            z = hidden @ self.weights["out"] + self.weights["bias"]
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(batch), y[rows]] -= 1
            p /= batch
            slope = {"out": hidden.T @ p, "bias": p.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
            back = (p @ self.weights["out"].T) * (hidden > 0)
            for i, w in enumerate(self.widths):
                patches, at = seen[i]
                own = back[:, i * self.filters:(i + 1) * self.filters]
                best = patches[np.arange(batch)[:, None], at]
                slope[f"filter{w}"] = np.einsum("nfd,nf->df", best, own)
                slope[f"bias{w}"] = own.sum(0)
                into = np.einsum("df,nf->nfd", self.weights[f"filter{w}"], own).reshape(batch, self.filters, w, -1)
                spots = x[rows][np.arange(batch)[:, None, None], at[:, :, None] + np.arange(w)]
                np.add.at(slope["bytes"], spots, into)
            slope["bytes"][0] = 0
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in slope.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                self.weights[k] -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self._training = False

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each whole text and its score."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        named = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for lo, hi in slices([len(texts[i]) for i in named], 1 << 16):
            cut = [self.windows(texts[i]) for i in named[lo:hi]]
            x = np.concatenate(cut)
            p = np.concatenate([self.probabilities(x[i:i + 256]) for i in range(0, len(x), 256)])
            p *= (x != 0).sum(1, keepdims=True)
            mean = np.add.reduceat(p, np.cumsum([0] + [len(c) for c in cut[:-1]]))
            mean /= np.maximum(mean.sum(1, keepdims=True), 1e-9)
            for i, m in zip(named[lo:hi], mean):
                out[i] = self.languages[int(m.argmax())], min(1.0, float(m.max()))
        return out


def disguised(text: str, rng: random.Random) -> str:
    """The text as one in no known language: its letters swapped throughout, at times for those of another script.

    Vowels mostly stay vowels, so that the result reads like a language.
    """
    letters = sorted(set(filter(str.isalpha, text.lower())))
    kind = rng.random()
    if kind < 0.2:
        first = rng.choice((0x61, 0x3B1, 0x430, 0x5D0, 0x628, 0x915, 0xE01, 0x3042, 0x4E00, 0xAC00))
        return text.lower().translate({ord(c): first + rng.randrange(24) for c in letters})
    groups = [letters] if kind < 0.4 else [[c for c in letters if (c in "aeiouyäöüáéíóúàèâêô") == v] for v in (True, False)]
    return text.lower().translate({ord(a): b for g in groups for a, b in zip(g, rng.sample(g, len(g)))})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE, others: bool = False) -> ByteConvNet | None:
    """Train on at most ``per_language`` texts of each language, picked by a hash of the text.

    Each text gives up to 16 windows spread over it.  Rows without text or language are
    ignored; without any usable row there is no model.  With ``others`` the model also
    learns to answer ``und`` for languages it wasn't shown, from disguised copies of the texts.
    """
    order = F.xxhash64(F.col(text))
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"), order.alias("h"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, per_language / n))).otherwise(share)
    rows = usable.where((F.pmod("h", F.lit(1 << 20)) / (1 << 20)) < share)
    pick = F.transform(F.sequence(F.lit(0), F.lit(15)),
                       lambda i: F.substring(F.col("text"), (i * F.length("text") / 16).cast("int") + 1, F.lit(128)))
    rows = rows.select("lang", F.when(F.length("text") > 2048, pick).otherwise(F.array("text")).alias("parts")).collect()
    net = ByteConvNet(sorted({*counts, UNKNOWN} if others else counts))
    x, y, rng = [], [], random.Random(13)
    for r in rows:
        examples = [(part, r["lang"]) for part in r["parts"]]
        if others:
            examples += [(disguised(part, rng), UNKNOWN) for part in r["parts"]]
        for part, name in examples:
            cut = net.windows(part)
            cut = cut[(cut != 0).sum(1) >= min(24, len(part))]
            x.append(cut)
            y += [net.languages.index(name)] * len(cut)
    if y:
        net.fit(np.concatenate(x), np.array(y))
    return net


def identify(docs: DataFrame, net: ByteConvNet | None, text: str = "text",
             lang_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row.

    Only the text is looked at.  NULL texts, texts without a letter, and all texts when
    there is no model get ``und`` with score 0.  Columns of the same names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.tolist()
            found = net.predict(texts) if net else [(UNKNOWN, 0.0)] * len(texts)
            yield pd.DataFrame(found, columns=["lang", "score"])

    named = docs.withColumn("_language", predict(F.col(text)))
    return named.withColumns({lang_column: F.col("_language.lang"), score_column: F.col("_language.score")}
                             ).drop("_language")
