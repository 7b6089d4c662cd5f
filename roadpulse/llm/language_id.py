"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its three-byte subwords (A-Z folded), which a linear layer
turns into one score per language. Both layers are trained together by stochastic gradient descent
on a bounded sample of distinct texts, in which every language has its share. Because mean and layer are linear, prediction adds up one number per subword and
language. The scores are then calibrated on held-out texts of the sample: a temperature fits their
confidence, and texts below a confidence that nearly all well-predicted texts reach are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_batches
from roadpulse.llm.windows import LOWER, Block, blocks

BITS = 16
DIMENSIONS = 16
SAMPLE_TEXTS = 6000  # distinct labelled texts for training, shared equally among the languages
LEAST_SAMPLE_TEXTS = 100  # of one language, however many languages there are; all texts of a language that has fewer
REJECTED_SHARE = 0.001  # of well-predicted held-out texts
UNDETERMINED = "und"


def subwords(block: Block) -> np.ndarray:
    """A bucket for each byte: the hash of the three bytes from there, 0 where the text ends sooner."""
    data = LOWER.astype(np.uint32)[block.data]
    found = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        joined = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        found[:-2] = np.maximum(joined * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS), 1)
    ends = block.offsets[1:]
    for back in (1, 2):
        found[ends[ends >= back] - back] = 0
    return found


@dataclass
class LanguageModel:
    """One weight per bucket and language, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, block: Block) -> np.ndarray:
        """Calibrated probability of each language for each text; equal ones for no subwords at all."""
        found = subwords(block)
        filled = np.flatnonzero(np.diff(block.offsets))
        sums = np.zeros((len(block), len(self.languages)))
        known = np.zeros(len(block))
        if len(filled):
            starts = block.offsets[filled]
            known[filled] = np.add.reduceat((found > 0).astype(np.int32), starts)
            for i, weights in enumerate(self.weights.T):
                sums[filled, i] = np.add.reduceat(weights[found], starts)
        scores = (sums / np.maximum(known, 1)[:, None] + self.bias * (known > 0)[:, None]) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


@dataclass
class Example:
    """The buckets of a text's subwords, with the share that each has in it."""

    found: np.ndarray
    share: np.ndarray

    @classmethod
    def read(cls, data: bytes) -> Example:
        """From pairs of a bucket and its count, as the tasks send them."""
        found, counts = np.frombuffer(data, np.uint32).reshape(-1, 2).T
        return cls(found, (counts / max(counts.sum(), 1)).astype(np.float32))


def _examples(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count the subwords of whole texts."""
    for block in blocks(batch["text"]):
        found, counted = subwords(block), []
        for a, b in zip(block.offsets.tolist(), block.offsets[1:].tolist()):
            buckets, counts = np.unique(found[a:b][found[a:b] > 0], return_counts=True)
            counted.append(np.column_stack([buckets, counts]).astype(np.uint32).tobytes())
        columns = [batch[c].slice(block.first, len(block)) for c in ("lang", "key")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counted, pa.binary())], ["lang", "key", "subwords"])


def train(examples: list[Example], languages: pd.Series, epochs: int = 6, rate: float = 4.0) -> LanguageModel:
    """Fit a model to a sample of labelled texts; every fifth text of a language only calibrates it."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BITS, 1), np.float32), np.zeros(1))
    truth = np.searchsorted(names, languages.to_numpy(str))
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    held_out = languages.groupby(languages.to_numpy(str)).cumcount().to_numpy() % 5 == 4
    fitted = np.flatnonzero(~held_out)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fitted):
            found, share = examples[i].found, examples[i].share
            mean = share @ embeddings[found]
            error = mean @ layer + bias
            error = np.exp(error - error.max())
            error /= error.sum()
            error[truth[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= np.float32(0.01) * step * error
            embeddings[found] -= step * np.outer(share, back)
    weights = embeddings @ layer
    weights[0] = 0
    if not held_out.any():
        held_out[:] = True
    return _calibrated(LanguageModel(names, weights, bias), [examples[i] for i in np.flatnonzero(held_out)], truth[held_out])


def _calibrated(model: LanguageModel, examples: list[Example], truth: np.ndarray) -> LanguageModel:
    scores = np.array([one.share @ model.weights[one.found] + model.bias * (len(one.found) > 0) for one in examples])

    def confidence(temperature: float) -> np.ndarray:
        scaled = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
        return scaled / scaled.sum(axis=1, keepdims=True)

    model.temperature = min((0.25, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0),
                            key=lambda t: -np.log(confidence(t)[np.arange(len(truth)), truth] + 1e-9).mean())
    final = confidence(model.temperature)
    right = final.argmax(axis=1) == truth
    if right.any():
        model.least = min(0.5, float(np.quantile(final[right].max(axis=1), REJECTED_SHARE)))
    return model


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Train on a fixed pseudo-random sample of labelled texts (text, lang); null labels are left out.

    Each language gives the same number of distinct texts, or all that it has. Texts are read whole, in the
    tasks; the driver gets their subword counts.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("key"))
    counts = {row.lang: row["count"] for row in usable.select("lang", "key").distinct().groupBy("lang").count().collect()}
    each = max(LEAST_SAMPLE_TEXTS, SAMPLE_TEXTS // max(len(counts), 1))
    # A tenth more than needed, as the number of hashes below an edge varies.
    edges = [(lang, min(1 << 31, int((1.1 * each + 20) / count * (1 << 31)))) for lang, count in counts.items()]
    chosen = (usable.join(F.broadcast(labelled.sparkSession.createDataFrame(edges, "lang string, edge long")), "lang")
              .where(F.shiftrightunsigned("key", 33) < F.col("edge")).select("lang", "key", "text"))
    counted = map_batches(chosen, _examples, "lang string, key long, subwords binary")
    sample = counted.groupBy("lang", "key").agg(F.min("subwords").alias("subwords")).toPandas()
    sample = sample.sort_values(["key", "lang"]).groupby("lang").head(each).sample(frac=1, random_state=0)
    return train([Example.read(data) for data in sample["subwords"]], sample["lang"])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text of documents (doc_id, text).

    Returns doc_id, lang_pred, score (the calibrated probability) and rejected. Null texts and texts
    without a letter are `und` with score 0 and rejected, as are texts the model is too unsure of,
    which keep their likeliest language. Each row is judged by itself; ids may be missing or repeat.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batch["text"]):
            chances = model.probabilities(block)
            best = chances.argmax(axis=1)
            ids, letters = (batch[c].slice(block.first, len(block)) for c in ("doc_id", "letters"))
            yield pa.RecordBatch.from_arrays([ids, letters, pa.array(np.array(model.languages, object)[best], pa.string()),
                                              pa.array(chances.max(axis=1))], ["doc_id", "letters", "best", "chance"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    found = map_batches(rows, predict, "doc_id long, letters boolean, best string, chance double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("best")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("chance")).otherwise(0.0).alias("score"),
                        (~F.col("letters") | (F.col("chance") < model.least)).alias("rejected"))
