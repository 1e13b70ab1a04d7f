"""Document- and sentence-level toxicity scoring, trained on document-level labels.

A document is toxic if any of its sentences is. Sentences are scored using word and word-prefix
features, and no sentence-level labels are required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from serieslake.llm import noisy_or
from serieslake.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    distinct_pairs,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    sum_segments,
)
from serieslake.llm.batches import Texts, build_byte_class, to_list_array, map_slices
from serieslake.llm.corpus import select_texts
from serieslake.llm.noisy_or import Bags, NoisyOr
from serieslake.llm.staging import stage
from serieslake.llm.words import ALPHANUMERIC, Words, hash_bytes

_SENTENCE_TERMINATORS = build_byte_class(b".!?\n")
# Word prefixes of these byte lengths approximate stems, which covers unseen inflections.
_STEM_BYTES = (4, 6, 8)
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
# A feature must be more than this many times as frequent in toxic documents as in clean ones.
# Otherwise, common words with a weak association would dominate the collected sample.
_MIN_LIFT = 2
_FEATURE_SELECTION_BYTES = 2 << 20
_UNTRAINED_MODEL = NoisyOr(np.zeros(0), -np.inf)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected feature hashes and the classifier trained on them."""

    features: np.ndarray
    classifier: NoisyOr


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 128 << 20,
    max_features: int = 20_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a hash-based sample of at most ``sample_rows`` whole documents per class and about
    ``sample_bytes`` of text. Spark selects the ``max_features`` features most strongly associated
    with toxicity; only their occurrences in the sample are collected to the driver.

    Null labels are ignored, duplicate rows count once, and conflicting labels resolve to toxic.
    If there are no toxic examples, the model scores every text as 0.
    """
    examples, label_counts = _sample_training_docs(
        docs, labels, sample_rows, sample_bytes
    )
    sample_counts = _count_by_class(examples)
    if not sample_counts[1]:
        return ToxicityModel(np.zeros(0, np.uint64), _UNTRAINED_MODEL)
    features = _select_features(examples, sample_counts, max_features)
    bags, toxic = _collect_training_bags(examples, HashIndex(features))
    # Reweight to restore the class proportions from before sampling.
    class_weights = (
        label_counts
        / label_counts.sum()
        * sample_counts.sum()
        / np.maximum(sample_counts, 1)
    )
    fitted = noisy_or.fit(bags, toxic, class_weights[toxic], len(features), penalty)
    is_active = fitted.weights > 0
    return ToxicityModel(
        features[is_active], NoisyOr(fitted.weights[is_active], fitted.leak)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score``, ``predicted`` and ``offending``.

    ``predicted`` is 1 if the score is at least ``threshold``. ``offending`` lists the zero-based
    ``number``, ``score`` and ``text`` of sentences that reach the threshold. For a toxic document,
    it also includes the highest-scoring sentences if they score above 0. Null or empty text has no
    sentences and gets the minimum possible score. Every input row produces an output row,
    regardless of its id. No shuffle is required.
    """
    index = HashIndex(model.features)

    def score_batch(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["text"])
        bags = Bags(*sentences.having(index), sentences.rows, len(batch))
        sentence_scores, doc_scores = model.classifier.chances(
            bags, model.classifier.logits(bags)
        )
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, sentences.rows, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        flagged = np.flatnonzero(
            (sentence_scores >= cutoffs[sentences.rows]) & (sentence_scores > 0)
        )
        fields = [
            sentences.numbers[flagged],
            sentence_scores[flagged],
            sentences.quote(flagged),
        ]
        offending = pa.StructArray.from_arrays(fields, ["number", "score", "text"])
        bounds = lengths_to_offsets(
            np.bincount(sentences.rows[flagged], minlength=len(batch))
        )
        predicted = (doc_scores >= threshold).astype(np.int32)
        return [
            batch["doc_id"],
            doc_scores,
            predicted,
            to_list_array(offending, bounds),
        ]

    schema = (
        "doc_id long, score double, predicted int, "
        "offending array<struct<number: long, score: double, text: string>>"
    )
    return map_slices(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        score_batch,
        schema,
    )


class _Sentences:
    """The sentences of a text column: spans between terminators that contain at least one word."""

    def __init__(self, column: pa.Array):
        self._column = column
        texts = Texts.of(pc.utf8_lower(column))
        self._words = Words.of(texts, ALPHANUMERIC)
        terminators_before = np.searchsorted(
            _find_sentence_terminators(texts), self._words.starts
        )
        rows = lengths_to_segment_ids(self._words.counts)
        sentence_starts = find_run_starts(terminators_before, rows)
        self._marks_before = terminators_before[sentence_starts]
        self._sentence_of_word = lengths_to_segment_ids(
            np.diff(sentence_starts, append=len(rows))
        )
        self.rows = rows[sentence_starts]
        self.numbers = concat_ranges(0, np.bincount(self.rows))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence id and hash of every word and stem."""
        words = self._words
        sentence_ids = [self._sentence_of_word]
        hashes = [words.hashes()]
        for size in _STEM_BYTES:
            long_words = np.flatnonzero(words.ends - words.starts >= size)
            sentence_ids.append(self._sentence_of_word[long_words])
            hashes.append(
                ~hash_bytes(
                    words.data, words.starts[long_words], np.full(len(long_words), size)
                )
            )
        return np.concatenate(sentence_ids), np.concatenate(hashes)

    def having(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence, feature) pairs for the features in ``index``."""
        sentence_ids, hashes = self.features()
        positions, features = index.find(hashes)
        return distinct_pairs(sentence_ids[positions], features)

    def quote(self, sentence_ids: np.ndarray) -> pa.Array:
        """Return the original text of the given sentences, including their terminators."""
        texts = Texts.of(self._column)
        bounds = np.concatenate(
            [[0], _find_sentence_terminators(texts) + 1, [len(texts.data)]]
        )
        terminators_before = self._marks_before[sentence_ids]
        rows = self.rows[sentence_ids]
        starts = np.maximum(bounds[terminators_before], texts.bounds[rows])
        ends = np.minimum(bounds[terminators_before + 1], texts.bounds[rows + 1])
        return pa.array(
            [texts.data[a:b].strip() for a, b in zip(starts, ends)], pa.string()
        )


def _find_sentence_terminators(texts: Texts) -> np.ndarray:
    return np.flatnonzero(texts.flags(_SENTENCE_TERMINATORS))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the sample (``doc_id``, ``text``, ``toxic``) and the class counts before sampling."""
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean").cast("int")
    )
    doc_labels = stage(
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ).rows
    id_hash = xxhash64("doc_id")
    clean, toxic = (
        doc_labels.filter(col("toxic") == n).orderBy(id_hash).limit(sample_rows)
        for n in (0, 1)
    )
    examples = stage(
        select_texts(docs).join(stage(clean.union(toxic)).lookup, "doc_id").distinct()
    )
    downsampled = examples.rows.filter(
        pmod(id_hash, lit(max(examples.size, 1))) < sample_bytes
    )
    return downsampled.withColumn("text", make_valid_utf8("text")), _count_by_class(
        doc_labels
    )


def _count_by_class(labels: DataFrame) -> np.ndarray:
    return np.array(
        labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )


def _select_features(
    examples: DataFrame, sample_counts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the hashes of features that are significantly more frequent in toxic documents."""

    def count_features(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["text"])
        sentence_ids, hashes = sentences.features()
        features = pa.array(hashes.view(np.int64)).dictionary_encode()
        feature_ids, rows = distinct_pairs(
            features.indices.to_numpy(), sentences.rows[sentence_ids]
        )
        bounds = np.append(find_run_starts(feature_ids), len(feature_ids))
        toxic = sum_segments(batch["toxic"].to_numpy()[rows], bounds)
        return [features.dictionary, np.diff(bounds) - toxic, toxic]

    counts = map_slices(
        examples,
        count_features,
        "feature long, clean long, toxic long",
        _FEATURE_SELECTION_BYTES,
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    total_clean, total_toxic = map(lit, sample_counts.tolist())
    split_loglik = _log_likelihood(clean, toxic) + _log_likelihood(
        total_clean - clean, total_toxic - toxic
    )
    statistic = 2 * (split_loglik - _log_likelihood(total_clean, total_toxic))
    exceeds_min_lift = toxic * total_clean > _MIN_LIFT * clean * total_toxic
    evidence = when(exceeds_min_lift, statistic).alias("evidence")
    significant = (
        counts.groupBy("feature")
        .agg(evidence)
        .filter(col("evidence") >= _CHI2_CRITICAL_VALUE)
    )
    top_features = significant.orderBy(desc("evidence"), "feature").limit(limit)
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of outcome counts under their empirical distribution."""
    return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)


def _collect_training_bags(
    examples: DataFrame, index: HashIndex
) -> tuple[Bags, np.ndarray]:
    """Collect the sample as bags of sentences with the selected features, along with its labels."""

    def extract_features(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["text"])
        sentence_ids, features = sentences.having(index)
        bounds = lengths_to_offsets(
            np.bincount(sentences.rows[sentence_ids], minlength=len(batch))
        )
        entries = sentences.numbers[sentence_ids], features
        list_columns = (
            to_list_array(column.astype(np.int32), bounds) for column in entries
        )
        return [batch["doc_id"], batch["toxic"], *list_columns]

    schema = "doc_id long, toxic int, sentences array<int>, features array<int>"
    table = map_slices(examples, extract_features, schema).toArrow().sort_by("doc_id")
    sentences = pc.list_flatten(table["sentences"]).to_numpy()
    features = pc.list_flatten(table["features"]).to_numpy().astype(np.int64)
    bag_ids = lengths_to_segment_ids(pc.list_value_length(table["features"]).to_numpy())
    run_starts = find_run_starts(bag_ids, sentences)
    instance_ids = lengths_to_segment_ids(np.diff(run_starts, append=len(bag_ids)))
    return (
        Bags(instance_ids, features, bag_ids[run_starts], len(table)),
        table["toxic"].to_numpy(),
    )
