"""Detect consecutively repeated word sequences (periodic runs) and collapse each to its first period.

These runs come from broken templates, keyword stuffing and degenerate model output, and models trained on them learn
to repeat themselves. Documents are processed independently in a single pass with no shuffle; ``square_catchers`` scans
each one word by word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pairloom.llm.spans import merge_spans, word_bounds
from pairloom.llm.square_catchers import PeriodicRun, find_periodic_runs
from pairloom.llm.text import TEXT, utf8_bytes
from pairloom.operators.lookup import unique_column_name

_SCAN = pa.struct(
    {
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(pa.struct(dict.fromkeys(PeriodicRun._fields, pa.int64()))),
        "collapsed": pa.binary(),
    }
)


def collapse_periodic_runs(documents: DataFrame, min_length: int = 12) -> DataFrame:
    """Add each document's ``runs`` and remove from ``text`` all words after the first period of each run.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span that is at least
    ``min_length`` words long and at least twice its smallest period. ``runs`` lists every run, including overlapping
    ones, as ``start`` (zero-based word index), ``length`` and ``period``, sorted by start and then period.
    ``longest_run`` is the longest run (the first on a tie), or null. Also adds ``n_words`` and ``n_dropped``.

    Each dropped word is removed with its preceding whitespace; the rest of the text is unchanged. Null text stays
    null, and null or empty text has no runs. Rows are processed independently, including duplicates. Other columns
    pass through unless an output column of the same name overwrites them.
    """
    if min_length < 2:
        raise ValueError("a run needs at least two words")

    @F.arrow_udf(from_arrow_type(_SCAN))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((_scan(text.as_py(), min_length) for text in texts), _SCAN)

    scan_col = unique_column_name("scan", documents)
    result = F.col(scan_col)
    lengths = result["runs"]["length"]
    output_columns = {
        TEXT: F.coalesce(result["collapsed"].cast("string"), F.col(TEXT)),
        **{field: result[field] for field in ("n_words", "n_dropped", "runs")},
        "longest_run": F.get(
            result["runs"],
            F.array_position(lengths, F.array_max(lengths)).cast("int") - 1,
        ),
    }
    return (
        documents.withColumn(scan_col, scan(utf8_bytes()))
        .withColumns(output_columns)
        .drop(scan_col)
    )


def _scan(text: bytes, min_length: int) -> dict:
    words = text.split()
    runs = sorted(
        find_periodic_runs(words, min_length), key=lambda run: (run.start, run.period)
    )
    if not runs:
        return {"n_words": len(words), "n_dropped": 0, "runs": []}
    starts, lengths, periods = np.array(runs).T
    drop_starts, drop_ends = merge_spans(starts + periods, starts + lengths)
    _, word_ends = word_bounds(text)
    retained_spans = zip(
        [0, *word_ends[drop_ends - 1]], [*word_ends[drop_starts - 1], len(text)]
    )
    return {
        "n_words": len(words),
        "n_dropped": int((drop_ends - drop_starts).sum()),
        "runs": [run._asdict() for run in runs],
        "collapsed": b"".join(text[start:end] for start, end in retained_spans),
    }
