"""Extract candidate duplicate excerpts and assign identical passages the same grouping key.

Each window of words has an anchor: the minimum hash of its shorter n-grams, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows
usually do too, so a small set of anchors covers all windows. A window whose anchor appears in no
other document is guaranteed to be unique. The rest are candidates that need an exact comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.words import (
    Words,
    run_start_mask,
    iter_slices,
    window_hashes,
    window_minima,
)
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import materialize

# Composite key for a text. It includes the text hash because document ids may not be unique.
TEXT_KEY = ["doc_id", "text_hash"]

# Maximum windows per section of a text, so that a long text is spread over many grouping keys.
SECTION_WINDOWS = 4096

_RUNS_SCHEMA = (
    "doc_id bigint, text_hash bigint, anchor bigint, first int, n_windows int"
)
_EXCERPTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, home bigint, owner bigint, is_home boolean, "
    "offset int, n_words int, text binary"
)


def find_shared_excerpts(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return excerpts covering every window whose anchor appears in two or more documents.

    ``texts`` has the ``TEXT_KEY`` columns and ``text``. Each excerpt has the key of its source text,
    its ``offset`` and ``n_words`` in that text, and its words joined by single spaces as ``text``.
    ``home`` is the grouping key: it identifies a section of ``owner``, the first document containing
    the excerpt's anchors. ``is_home`` is true if the excerpt comes from that section. All
    occurrences of a window fall in excerpts with the same ``home``.
    """
    texts = texts.select(*TEXT_KEY, "text")
    runs = texts.mapInArrow(
        partial(_find_anchor_runs, window, anchor_words), _RUNS_SCHEMA
    )
    runs = materialize(runs, "anchor-runs")

    section_id = xxhash64(*TEXT_KEY, floor(col("first") / SECTION_WINDOWS))
    homes = runs.groupBy("anchor").agg(
        min_by(section_id, "doc_id").alias("home"),
        F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("latest"),
    )
    homes = materialize(homes.where("owner < latest").drop("latest"), "anchor-homes")

    shared = salted_join(runs, homes, "anchor").withColumn(
        "is_home", section_id == col("home")
    )
    distinct_runs = collect_set(
        struct("first", "n_windows", "home", "owner", "is_home")
    )
    runs_by_text = shared.groupBy(*TEXT_KEY).agg(
        sort_array(distinct_runs).alias("runs")
    )
    # A shuffle hash join avoids sorting the texts. Don't broadcast: the runs grow with the corpus.
    joined = texts.join(
        materialize(runs_by_text, "shared-runs").hint("shuffle_hash"), TEXT_KEY
    )
    return joined.mapInArrow(partial(_extract_excerpts, window), _EXCERPTS_SCHEMA)


def _find_anchor_runs(
    window: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor and a section."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            words = Words(batch["text"][chunk])
            ngram_hashes = window_hashes(words.hashes(), anchor_words)
            starts = words.window_starts(window)
            anchors = window_minima(ngram_hashes, window - anchor_words + 1)[starts]
            text_indices = words.owners[starts]
            offsets = starts - words.first_word[text_indices]
            run_starts = np.flatnonzero(
                run_start_mask(anchors) | (offsets % SECTION_WINDOWS == 0)
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][chunk].take(text_indices[run_starts])
                        for name in TEXT_KEY
                    },
                    "anchor": anchors[run_starts].view(np.int64),
                    "first": offsets[run_starts].astype(np.int32),
                    "n_windows": np.diff(run_starts, append=len(starts)).astype(
                        np.int32
                    ),
                }
            )


def _extract_excerpts(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent runs that share a ``home`` and extract the words they cover."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = batch[chunk]
            runs = rows["runs"].flatten()
            text_indices = np.repeat(np.arange(len(rows)), rows["runs"].value_lengths())
            starts, n_windows, homes, owners, is_home = (
                field.to_numpy(zero_copy_only=False) for field in runs.flatten()
            )
            has_gap = starts != np.roll(starts + n_windows, 1)
            first_runs = np.flatnonzero(
                has_gap
                | run_start_mask(text_indices)
                | run_start_mask(homes)
                | run_start_mask(is_home)
            )
            sizes = np.add.reduceat(n_windows, first_runs, dtype=np.int32) + window - 1

            words = [
                text.split() for text in rows["text"].cast(pa.binary()).to_pylist()
            ]
            spans = zip(
                text_indices[first_runs].tolist(),
                starts[first_runs].tolist(),
                sizes.tolist(),
            )
            yield pa.record_batch(
                {
                    **{
                        name: rows[name].take(text_indices[first_runs])
                        for name in TEXT_KEY
                    },
                    "home": homes[first_runs],
                    "owner": owners[first_runs],
                    "is_home": is_home[first_runs],
                    "offset": starts[first_runs],
                    "n_words": sizes,
                    "text": [
                        b" ".join(words[row][pos : pos + size])
                        for row, pos, size in spans
                    ],
                }
            )
