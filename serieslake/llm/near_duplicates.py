"""Near-duplicate document detection using fast similarity sketching, LSH and exact verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from serieslake.llm import sketches, union_find
from serieslake.llm.arrays import mix64, sum_segments
from serieslake.llm.batches import Texts, map_slices
from serieslake.llm.corpus import deduplicate_by_id, select_texts
from serieslake.llm.linking import Candidates
from serieslake.llm.staging import stage
from serieslake.llm.words import NON_SPACE, Words


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    bands: int = 48,
    band_size: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each document is represented by its set of ``width``-word shingles, after splitting on ASCII
    whitespace and lowercasing A-Z; a shorter text is a single shingle. Two documents match if their
    exact Jaccard similarity is at least ``threshold``. ``component_id`` is the lowest id in the
    connected component, and that document is the one kept. Null or blank text has no shingles and
    no matches. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input produces
    empty output.

    There are no false positives. A pair with similarity ``s`` shares no band with probability
    about ``(1 - s ** band_size) ** bands``: by default two in a million at the threshold.
    """
    texts = deduplicate_by_id(select_texts(docs))
    signature_fn = partial(
        _compute_signatures, width=width, bands=bands, band_size=band_size
    )
    schema = (
        "doc_id long, n_shingles long, digest_0 long, digest_1 long, bands array<long>"
    )
    signatures = stage(map_slices(texts, signature_fn, schema)).rows

    # Map identical shingle sets to their lowest id so exact duplicates add no candidate pairs.
    digest_columns = ["digest_0", "digest_1"]
    by_digest = signatures.filter("n_shingles > 0").groupBy(*digest_columns)
    groups = by_digest.agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    canonicalized = signatures.join(
        stage(groups.filter("copies > 1")).lookup, digest_columns, "left"
    )
    canonicalized = canonicalized.withColumn("id", coalesce("id", "doc_id"))

    candidates = Candidates.of(canonicalized.filter("id = doc_id AND n_shingles > 0"))
    candidate_texts = texts.toDF("id", "text").join(
        candidates.ids.lookup, "id", "left_semi"
    )
    verifier = sketches.exact_jaccard(threshold, partial(word_shingles, width=width))
    forest = candidates.components(stage(candidate_texts).rows, verifier)
    return union_find.find(canonicalized, forest, component_id="id").select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id = component_id").alias("kept"),
    )


def word_shingles(column: pa.Array, width: int) -> sketches.Sets:
    words = Words.of(Texts.of(column).ascii_lower(), NON_SPACE)
    return sketches.hash_shingles(words.hashes(), words.bounds, width)


def _compute_signatures(
    batch: pa.RecordBatch, width: int, bands: int, band_size: int
) -> list:
    shingles = word_shingles(batch["text"], width).distinct()
    hash_halves = mix64(shingles.hashes), mix64(~shingles.hashes)
    digests = (
        sum_segments(half, shingles.bounds).view(np.int64) for half in hash_halves
    )
    return [
        batch["doc_id"],
        shingles.sizes,
        *digests,
        sketches.compute_lsh_buckets(shingles, bands, band_size),
    ]
