"""Sentence-level toxicity detection, trained on document labels by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a logistic score from its cues (word and word
stem features). Scores are combined by noisy-OR, so a document is toxic if any sentence is.
Sentences without cues contribute nothing, so length alone never makes a document toxic.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    log,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.batches import (
    Batches,
    flatten_struct_lists,
    find_run_starts,
    build_struct_lists,
    iter_text_chunks,
)
from riskloom.llm.tables import stored, valid_utf8_text
from riskloom.llm.words import Words
from riskloom.session import create_local_df

THRESHOLD = 0.5
SENTENCE_ENDS = ".!?\n。！？"
STEM_LETTERS = range(3, 9)

# The log-odds of a sentence before cue weights are added. Each cue is initialised to even odds.
BIAS = -6.0

# The minimum lift (toxic vs. non-toxic frequency) and G statistic to select a feature as a cue.
MIN_LIFT = 2.0
MIN_EVIDENCE = 6.0

STEPS = 300
STEP_SIZE = 0.1
SPARSITY = 0.2

# Cap the leak so that a text without cues is never rejected, whatever the label distribution.
MAX_LEAK = 0.25

VERDICT = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


class Sentences(NamedTuple):
    """The source ``row`` and span of each sentence containing a cue, plus all cue occurrences."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence_of_cue: np.ndarray
    cue: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes, weights and the ``leak``: the probability that a text without cues is toxic."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        cues, weights, leak = spark.read.parquet(path).first()
        return cls(np.array(cues, np.int64), np.array(weights, float), leak)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, for scoring unlabelled corpora later."""
        state = self.cues.tolist(), self.weights.tolist(), self.leak
        schema = "cues array<bigint>, weights array<double>, leak double"
        create_local_df(spark, [state], schema).write.parquet(path)

    def verdict(self) -> Column:
        """Return the overall ``score`` of ``text`` and its individually ``offending`` sentences."""

        @arrow_udf(VERDICT)
        def score_texts(texts: pa.Array) -> pa.Array:
            index = pd.Index(self.cues)
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._judge(chunk["text"], index) for chunk in chunks]
            )

        return score_texts(valid_utf8_text())

    def _judge(self, texts: pa.Array, index: pd.Index) -> pa.StructArray:
        sentences = _extract_cue_sentences(texts, index)
        hazard = _compute_hazards(
            self.weights, sentences.sentence_of_cue, sentences.cue
        )
        doc_scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(sentences.row, hazard, len(texts))
        )
        sentence_scores = -np.expm1(-hazard)
        toxic = sentence_scores >= THRESHOLD
        offending = build_struct_lists(
            sentences.row[toxic],
            len(texts),
            start=sentences.start[toxic],
            end=sentences.end[toxic],
            score=sentence_scores[toxic],
        )
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 20_000,
    max_cues: int = 20_000,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) using only text features.

    Training uses a deterministic sample of at most ``per_class`` labels per class, downsampled to
    fit each class's share of the ``max_occurrences`` cue budget. The remaining documents are
    reweighted to restore the original class balance. Labels other than 0 and 1 and labels without
    a matching document are ignored, and an id with both labels is treated as toxic. Without usable
    training data, every score is below the threshold.
    """
    sample, class_weights = _sample_by_class(docs, labels, per_class)
    cues = _select_cues(sample, max_cues)

    def build_bags(batches: Batches) -> Batches:
        index = pd.Index(cues)
        for chunk in iter_text_chunks(batches):
            row, _, _, sentence, cue = _extract_cue_sentences(chunk["text"], index)
            bag = build_struct_lists(
                row[sentence], len(chunk), sentence=sentence, cue=cue
            )
            yield chunk.select(["draw", "toxic"]).append_column("bag", bag)

    schema = "draw bigint, toxic int, bag array<struct<sentence: bigint, cue: bigint>>"
    bags = stored(sample.mapInArrow(build_bags, schema), "toxicity-bags")
    train_bags, sampling_weights = _downsample_to_budget(bags, max_occurrences)
    weights, leak = _fit(
        train_bags.toArrow().sort_by("draw"),
        len(cues),
        class_weights * sampling_weights,
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` and ``offending`` sentence spans in code points.

    Null and empty texts get the model's leak probability as their score.
    """
    return docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(model.verdict()["score"] < threshold)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of labelled texts and the inverse sampling rate of each class.

    The sampled labels are broadcast, so only the sampled texts are ever shuffled.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    valid_labels = stored(
        valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic")), "labels"
    )
    sampled = []
    weights = []
    sample_key = xxhash64(col("doc_id").cast("long")).alias("draw")
    for class_labels in (valid_labels.where(col("toxic") == label) for label in (0, 1)):
        rows = class_labels.orderBy(sample_key).take(per_class)
        sampled += rows
        weights.append(
            class_labels.count() / len(rows) if len(rows) == per_class else 1.0
        )
    sampled = broadcast(
        create_local_df(docs.sparkSession, sampled, "doc_id bigint, toxic int")
    )
    texts = (
        docs.select("doc_id", valid_utf8_text())
        .join(sampled, "doc_id")
        .groupBy(sample_key, "toxic")
    )
    return stored(texts.agg(F.max("text").alias("text")), "toxicity-sample"), np.array(
        weights
    )


def _downsample_to_budget(
    bags: DataFrame, max_occurrences: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the bags that fit the budget in ``draw`` order, and inverse sampling rates per class.

    Each class gets half of the budget plus whatever the other class leaves unused. The first bag
    of each class is always kept, regardless of size.
    """
    sizes = (
        bags.select("draw", "toxic", F.size("bag").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    sample_key, toxic, size = (column.to_numpy() for column in sizes.columns)
    sampling_weights = np.ones(2)
    for label in (0, 1):
        in_class = toxic == label
        budget = max(max_occurrences // 2, max_occurrences - size[~in_class].sum())
        n_sampled = max(np.count_nonzero(np.cumsum(size[in_class]) <= budget), 1)
        if n_sampled < in_class.sum():
            bags = bags.where(
                (col("toxic") != label)
                | (col("draw") < int(sample_key[in_class][n_sampled]))
            )
            sampling_weights[label] = in_class.sum() / n_sampled
    return bags, sampling_weights


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature hash for every word and each of its stems."""
    indices = [np.arange(len(words.start))]
    hashes = [words.hashes()]
    for stem_length in STEM_LETTERS:
        indices.append(np.flatnonzero(words.end - words.start >= stem_length))
        hashes.append(words.hashes(stem_length)[indices[-1]] + np.uint64(stem_length))
    return np.concatenate(indices), np.concatenate(hashes).view(np.int64)


def _select_cues(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Select the top features overrepresented in toxic documents, ranked by G statistic."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"])
            word, feature = _extract_features(words)
            codes, uniques = pd.factorize(feature)
            codes, row = np.divmod(
                pd.unique(codes * len(chunk) + words.row[word]), len(chunk)
            )
            toxic_codes = codes[chunk["toxic"].to_numpy()[row] == 1]
            doc_freq, toxic_freq = (
                np.bincount(x, minlength=len(uniques)) for x in (codes, toxic_codes)
            )
            yield pa.record_batch(
                {"feature": uniques, "seen": doc_freq, "bad": toxic_freq}
            )

    n_docs, n_toxic = sample.agg(count("*"), count_if(col("toxic") == 1)).first()
    if n_toxic in (0, n_docs):
        return np.zeros(0, np.int64)
    counts = sample.mapInArrow(
        count_doc_frequencies, "feature bigint, seen bigint, bad bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("seen").alias("seen"), F.sum("bad").alias("bad")
    )
    doc_freq, toxic_freq = col("seen"), col("bad")

    def compute_g_term(observed: Column, total: Column, expected_rate: float) -> Column:
        ratio = try_divide(observed, total * expected_rate)
        return when(observed > 0, 2 * observed * log(ratio)).otherwise(0)

    toxic_rate = n_toxic / n_docs
    n_absent = n_docs - doc_freq
    g_statistic = (
        compute_g_term(toxic_freq, doc_freq, toxic_rate)
        + compute_g_term(doc_freq - toxic_freq, doc_freq, 1 - toxic_rate)
        + compute_g_term(n_toxic - toxic_freq, n_absent, toxic_rate)
        + compute_g_term(n_absent - (n_toxic - toxic_freq), n_absent, 1 - toxic_rate)
    )
    has_min_lift = toxic_freq / n_toxic >= MIN_LIFT * (doc_freq - toxic_freq) / (
        n_docs - n_toxic
    )
    ranked = counts.where(has_min_lift & (g_statistic >= MIN_EVIDENCE)).orderBy(
        g_statistic.desc(), "feature"
    )
    return ranked.limit(max_cues).toArrow()["feature"].to_numpy()


def _extract_cue_sentences(texts: pa.Array, cues: pd.Index) -> Sentences:
    words = Words(texts)
    word, feature = _extract_features(words)
    cue = cues.get_indexer(feature)
    word, cue = word[cue >= 0], cue[cue >= 0]
    sentence_ends = np.flatnonzero(
        np.isin(words.points, [ord(char) for char in SENTENCE_ENDS])
    )
    first_words = np.union1d(np.searchsorted(words.start, sentence_ends), words.first)
    matched, sentence = np.unique(
        np.searchsorted(first_words, word, "right"), return_inverse=True
    )
    first = first_words[matched - 1]
    last = first_words[matched] - 1
    row = words.row[first]
    order = np.argsort(sentence, kind="stable")
    start = words.start[first] - words.offsets[row]
    end = words.end[last] - words.offsets[row]
    return Sentences(row, start, end, sentence[order], cue[order])


def _compute_hazards(
    weights: np.ndarray, sentence: np.ndarray, cue: np.ndarray
) -> np.ndarray:
    """Return -log(1 - p) for each sentence; under noisy-OR these are additive within a document."""
    return np.logaddexp(0, BIAS + np.bincount(sentence, weights[cue]))


def _fit(
    bags: pa.Table, cues: int, class_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximise the noisy-OR likelihood, fitting non-negative weights by Adam and the leak by EM."""
    toxic = bags["toxic"].to_numpy()
    doc_weights = class_weights[toxic]
    doc, sentence, cue = flatten_struct_lists(
        bags["bag"].combine_chunks(), "sentence", "cue"
    )
    starts = find_run_starts(doc << 32 | sentence)
    doc = doc[starts]
    sentence = np.searchsorted(starts, np.arange(len(cue)), "right") - 1
    weights = np.full(cues, -BIAS)
    moment1 = 0.0
    moment2 = 0.0
    leak = 0.01
    for _ in range(STEPS):
        hazard = _compute_hazards(weights, sentence, cue)
        p_toxic = 1 - (1 - leak) * np.exp(-np.bincount(doc, hazard, len(toxic)))
        logit_gradient = (doc_weights * (1 - toxic / p_toxic))[doc] * -np.expm1(-hazard)
        gradient = np.bincount(cue, logit_gradient[sentence], cues) + SPARSITY
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        weights = np.maximum(
            weights - STEP_SIZE * moment1 / (np.sqrt(moment2) + 1e-9), 0
        )
        leak = ((doc_weights * toxic * leak / p_toxic).sum() + 0.1) / (
            doc_weights.sum() + 1
        )
    return weights, min(float(leak), MAX_LEAK)
