"""Language identification by the cross-entropy of a text under one character model per language."""

import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    map_from_arrays,
    monotonically_increasing_id,
    percentile,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from serieslake.llm.arrays import lengths_to_offsets, sum_segments
from serieslake.llm.batches import Texts, to_list_array, map_slices
from serieslake.llm.corpus import select_texts
from serieslake.llm.kneser_ney import CHAR_BITS, ORDER, KneserNey
from serieslake.llm.kneser_ney_tables import KneserNeyTables
from serieslake.llm.staging import stage

UNDETERMINED = "und"

# Each distinct n-gram is scored once per slice, so larger slices save work.
_MAX_SLICE_BYTES = 2 << 20
_WORD_SEPARATOR = ord(" ")
# Letters beyond 16 bits are hashed into the surrogate and private-use ranges and may collide.
_SPARE_CODES = range(0xD800, 0xF900)
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
# ``n`` counts all occurrences; ``n_spare`` counts those in texts held out for calibration.
_NGRAM_COUNTS_SCHEMA = "lang string, gram long, n long, n_spare long"


class StoredModels:
    """Table-backed models. Scores of frequent n-grams are cached in memory; the rest are joined."""

    def __init__(self, counts: DataFrame, max_ngrams: int):
        self._tables = KneserNeyTables(counts)
        self.names = self._tables.names
        top_ngrams = _select_top_ngrams(counts, max_ngrams // len(self.names))
        self._held = self._tables.bits(top_ngrams).toArrow()

    def __iter__(self):
        return iter(self.names)

    def measure(self, texts: DataFrame, key_col: str) -> DataFrame:
        """Return ``key_col``, ``has_letter``, ``length`` and per-model ``bits`` for each row."""
        cached_ngrams = self._held["gram"].combine_chunks()
        num_langs = len(self.names)
        # Append a row of zeros as a placeholder for uncached n-grams.
        cached_bits = np.append(
            pc.list_flatten(self._held["bits"]).to_numpy(), np.zeros(num_langs)
        )
        cached_bits = cached_bits.reshape(-1, num_langs)

        def score_cached_ngrams(batch: pa.RecordBatch) -> list:
            ngrams = _CharNgrams(batch["text"])
            distinct = ngrams.distinct.view(np.int64)
            bounds = lengths_to_offsets(ngrams.counts)
            cache_indices = (
                pc.index_in(distinct, cached_ngrams)
                .fill_null(len(cached_ngrams))
                .to_numpy()[ngrams.indices]
            )
            sums = np.array(
                [
                    sum_segments(lang_bits[cache_indices], bounds)
                    for lang_bits in cached_bits.T
                ]
            )
            bits = to_list_array(sums.T.ravel(), np.arange(len(batch) + 1) * num_langs)
            is_rare = cache_indices == len(cached_ngrams)
            rare_ngrams = to_list_array(
                distinct[ngrams.indices[is_rare]], lengths_to_offsets(is_rare)[bounds]
            )
            return [batch[key_col], ngrams.has_letter, ngrams.counts, bits, rare_ngrams]

        columns = (
            "has_letter boolean, length long, bits array<double>, rare array<long>"
        )
        schema = f"{key_col} {dict(texts.dtypes)[key_col]}, {columns}"
        partial_scores = map_slices(
            texts.select(key_col, "text"), score_cached_ngrams, schema, _MAX_SLICE_BYTES
        )
        partial_scores = stage(
            partial_scores.withColumn("row", monotonically_increasing_id())
        ).rows
        rare_ngrams = partial_scores.select("row", explode("rare").alias("gram"))
        sums = array(*(F.sum(col("bits")[i]) for i in range(num_langs))).alias("rest")
        rare_scores = (
            rare_ngrams.join(stage(self._tables.bits(rare_ngrams)).lookup, "gram")
            .groupBy("row")
            .agg(sums)
        )
        bits = coalesce(zip_with("bits", "rest", lambda x, y: x + y), "bits")
        joined_scores = partial_scores.join(stage(rare_scores).lookup, "row", "left")
        return joined_scores.select(key_col, "has_letter", "length", bits.alias("bits"))


Models = dict[str, KneserNey] | StoredModels


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and their rejection thresholds.

    ``limits`` maps each calibrated language to its mean bits per character and the maximum
    ``_excess_entropy`` allowed above that mean.
    """

    models: Models
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)


def fit_language_model(
    docs: DataFrame, rejection_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Spark counts n-grams across all rows, and none are pruned. ``max_ngrams`` only limits how many
    are held in memory: a larger model is backed by tables and gives the same results.

    Rejection thresholds are calibrated on a 10% holdout, using models trained on the other 90%, so
    that about ``rejection_rate`` of a language's own texts are rejected. A language with too few
    texts to calibrate rejects nothing. Duplicate rows are counted each time. Empty input returns a
    model with no languages.
    """
    text = make_valid_utf8(col("text").cast("string"))
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(col("lang").cast("string"), text.alias("text")).dropna()
    examples = labelled.withColumn("spare", is_holdout)
    partial_counts = map_slices(
        examples, _count_ngrams, _NGRAM_COUNTS_SCHEMA, _MAX_SLICE_BYTES
    )
    totals = F.sum("n").alias("n"), F.sum("n_spare").alias("n_spare")
    counts = stage(partial_counts.groupBy("lang", "gram").agg(*totals))
    if counts.count <= max_ngrams:
        local_counts = counts.rows.toArrow()
        models = _build_models(local_counts, local_counts["n"])
        calibration_models = _build_models(
            local_counts, pc.subtract(local_counts["n"], local_counts["n_spare"])
        )
    else:
        models = StoredModels(counts.rows, max_ngrams)
        train_counts = counts.rows.withColumn("n", expr("n - n_spare")).filter("n > 0")
        calibration_models = (
            {} if train_counts.isEmpty() else StoredModels(train_counts, max_ngrams)
        )
    return LanguageModel(
        models,
        _calibrate_rejection_thresholds(
            examples.filter("spare"), calibration_models, rejection_rate
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row.

    ``lang_pred`` is the language with the lowest cross-entropy, in bits per character, with ties
    broken alphabetically. ``score`` is its probability among the trained languages. ``rejected``
    means the text exceeds that language's rejection threshold, as with an unseen language.

    Null texts, texts without letters, and all texts under a model with no languages are labelled
    ``und`` and rejected, with score 0 and null cross-entropy. Every row gets a result. The only
    shuffles are for the rare n-grams of a table-backed model.
    """
    langs = sorted(model.models)
    mean_entropy, max_excess = np.array(
        [model.limits.get(lang, (0, np.inf)) for lang in [*langs, None]]
    ).T

    def predict(
        ids: pa.Array, bits: np.ndarray, lengths: np.ndarray, is_scorable: np.ndarray
    ) -> list:
        best_idx = np.where(is_scorable, bits.argmin(axis=0), len(langs))
        min_bits = bits.min(axis=0)
        # Adjacent n-grams overlap and are not independent evidence, so scale down by ORDER.
        scores = is_scorable / np.exp2((min_bits - bits) / ORDER).sum(axis=0)
        entropies = min_bits / np.maximum(lengths, 1)
        rejected = ~is_scorable | (
            _excess_entropy(entropies, mean_entropy[best_idx], lengths)
            > max_excess[best_idx]
        )
        predicted = pa.array([*langs, UNDETERMINED]).take(best_idx)
        return [
            ids,
            predicted,
            scores,
            pa.array(entropies, mask=~is_scorable),
            rejected,
        ]

    def predict_from_texts(batch: pa.RecordBatch) -> list:
        ngrams = _CharNgrams(batch["text"])
        bits = ngrams.bits(models) if models else np.zeros((1, len(batch)))
        return predict(
            batch["doc_id"], bits, ngrams.counts, ngrams.has_letter & bool(models)
        )

    def predict_from_scores(batch: pa.RecordBatch) -> list:
        bits = batch["bits"].flatten().to_numpy().reshape(len(batch), -1).T
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        return predict(batch["doc_id"], bits, batch["length"].to_numpy(), has_letter)

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    if isinstance(model.models, StoredModels):
        return map_slices(
            model.models.measure(texts, "doc_id"), predict_from_scores, schema
        )
    models = [model.models[lang] for lang in langs]
    return map_slices(texts, predict_from_texts, schema, _MAX_SLICE_BYTES)


class _CharNgrams:
    """Character n-grams of lowercased texts, with runs of separators collapsed to one space."""

    def __init__(self, column: pa.Array):
        padding = " " * (ORDER - 1)
        padded = pc.binary_join_element_wise(padding, column.cast(pa.string()), " ", "")
        code_points = np.frombuffer(
            Texts.of(padded).data.decode().encode("utf-32-le"), np.int32
        )
        code_points = code_points.astype(np.int64)
        bounds = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        code_table, is_letter = _build_code_table(np.bincount(code_points))
        codes = code_table[code_points]
        # The prediction targets are word characters and the first separator after each word.
        is_target = codes != _WORD_SEPARATOR
        is_target[1:] |= is_target[:-1]
        is_padding = np.zeros(len(codes), bool)
        is_padding[bounds[:-1, None] + np.arange(len(padding))] = True
        keep_mask = is_target | is_padding
        codes = np.concatenate(
            [np.full(len(padding), _WORD_SEPARATOR, np.uint16), codes[keep_mask]]
        ).astype(">u2")
        # Reading adjacent codes as one big-endian integer gives the packed n-gram.
        ngrams = np.ndarray(
            len(codes) - len(padding), ">u8", codes, strides=(codes.itemsize,)
        )
        encoded = pa.array(
            ngrams.astype(np.uint64)[is_target[keep_mask]]
        ).dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy()
        self.indices = encoded.indices.to_numpy().astype(np.int64)
        self.counts = sum_segments(is_target, bounds)
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], bounds[:-1])

    def bits(self, models: list[KneserNey]) -> np.ndarray:
        """Return the total surprisal, in bits, of each text (column) under each model (row)."""
        bounds = lengths_to_offsets(self.counts)
        return np.array(
            [sum_segments(m.bits(self.distinct)[self.indices], bounds) for m in models]
        )


def _build_code_table(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup arrays mapping each observed code point to its 16-bit code and letter flag."""
    codes = np.full(len(frequencies), _WORD_SEPARATOR, np.uint16)
    is_letter = np.zeros(len(frequencies), bool)
    for code_point in np.flatnonzero(frequencies).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            code = ord(chr(code_point).lower()[0])
            codes[code_point] = (
                _SPARE_CODES[code % len(_SPARE_CODES)] if code >> CHAR_BITS else code
            )
            is_letter[code_point] = category == "L"
    return codes, is_letter


def _excess_entropy(entropy, mean_entropy, length):
    """Return the cross-entropy above the mean, scaled down for short texts, which are noisier."""
    return (entropy - mean_entropy) * (length / (length + 100)) ** 0.5


def _count_ngrams(batch: pa.RecordBatch) -> list:
    ngrams = _CharNgrams(batch["text"])
    langs = batch["lang"].dictionary_encode()
    vocab_size = len(ngrams.distinct)
    offsets = langs.indices.to_numpy().astype(np.int64) * vocab_size
    group_keys = np.repeat(offsets, ngrams.counts) + ngrams.indices
    is_holdout = np.repeat(batch["spare"].to_numpy(zero_copy_only=False), ngrams.counts)
    counts = pc.value_counts(
        (2 * group_keys + is_holdout)[np.repeat(ngrams.has_letter, ngrams.counts)]
    )
    (group_keys, is_holdout), n = (
        np.divmod(counts.field(0).to_numpy(), 2),
        counts.field(1).to_numpy(),
    )
    lang_ids, ngram_ids = np.divmod(group_keys, max(vocab_size, 1))
    return [
        langs.dictionary.take(lang_ids),
        ngrams.distinct[ngram_ids].view(np.int64),
        n,
        n * is_holdout,
    ]


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select each language's most frequent n-grams, returning at most ``limit`` rows in total."""
    limit_per_lang = limit // max(counts.select("lang").distinct().count(), 1)
    # Break ties with a hash bucket so that the cutoff can fall within a group of equal counts.
    bucketed = counts.withColumn("lot", pmod(xxhash64("gram"), lit(256)))
    window = Window.partitionBy("lang").orderBy(desc("n"), desc("lot"))
    sort_key = struct("n", "lot")
    running_count = F.sum("count").over(window)
    histogram = (
        bucketed.groupBy("lang", "n", "lot").count().withColumn("held", running_count)
    )
    cutoffs = (
        histogram.filter(col("held") <= limit_per_lang)
        .groupBy("lang")
        .agg(F.min(sort_key).alias("cut"))
    )
    top_ngrams = bucketed.join(stage(cutoffs).lookup, "lang").filter(
        sort_key >= col("cut")
    )
    return top_ngrams.select(*counts.columns)


def _build_models(
    counts: pa.Table, frequencies: pa.ChunkedArray
) -> dict[str, KneserNey]:
    models = {}
    observed = counts.append_column("seen", frequencies).filter(pc.field("seen") > 0)
    for lang in observed["lang"].unique().to_pylist():
        lang_counts = observed.filter(pc.field("lang") == lang)
        models[lang] = KneserNey(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts["seen"].to_numpy(),
        )
    return models


def _calibrate_rejection_thresholds(
    examples: DataFrame, models: Models, rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Return each language's mean cross-entropy and rejection threshold.

    The threshold is the ``1 - rejection_rate`` quantile of its texts' excess entropy.
    """

    def score_with_label_model(batch: pa.RecordBatch) -> list:
        bits, lengths = np.zeros((2, len(batch)))
        for lang in models.keys() & batch["lang"].unique().to_pylist():
            rows = np.flatnonzero(
                pc.equal(batch["lang"], lang).to_numpy(zero_copy_only=False)
            )
            ngrams = _CharNgrams(batch["text"].take(rows))
            (bits[rows],) = ngrams.bits([models[lang]])
            lengths[rows] = ngrams.counts * ngrams.has_letter
        return [batch["lang"], bits, lengths]

    if isinstance(models, StoredModels):
        all_scores = models.measure(
            examples.filter(col("lang").isin(models.names)), "lang"
        )
        label_bits = map_from_arrays(lit(models.names), "bits")[col("lang")]
        scored = all_scores.filter("has_letter").select(
            "lang", label_bits.alias("bits"), "length"
        )
    else:
        schema = "lang string, bits double, length double"
        scored = map_slices(examples, score_with_label_model, schema, _MAX_SLICE_BYTES)
    scored = stage(
        scored.filter("length > 0").withColumn("entropy", expr("bits / length"))
    ).rows
    means = scored.groupBy("lang").agg(
        avg("entropy").alias("usual"), count("*").alias("texts")
    )
    means = stage(means.filter(col("texts") >= _MIN_CALIBRATION_TEXTS))
    # Round to limit the number of distinct values the exact percentile keeps in memory.
    excess = F.round(_excess_entropy(col("entropy"), col("usual"), col("length")), 3)
    by_lang = scored.join(means.lookup, "lang").groupBy("lang", "usual")
    thresholds = by_lang.agg(percentile(excess, 1 - rejection_rate)).collect()
    return {
        lang: (mean_entropy, max_excess)
        for lang, mean_entropy, max_excess in thresholds
    }
