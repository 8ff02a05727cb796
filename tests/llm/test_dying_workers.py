"""Word-level operators return the same rows when tasks crash midway and are retried.

Local Spark only retries tasks if the master URL enables it, so this test needs its own session and process.
"""

import itertools
import os
import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from pairloom.llm import periodic_runs, sentence_pieces, token_alignment
from pairloom.session import build_session
from pairloom.workspace import run_concurrently
from tests.llm.corpus import make_documents, generate_text

# Functions that run inside tasks, each with the number of calls that succeed before the first attempt crashes.
STEPS = [
    (sentence_pieces, "_cut_block", 1),
    (sentence_pieces, "_answer_bucket", 1),
    (sentence_pieces, "_join_block", 1),
    (periodic_runs, "_scan", 3),
    (token_alignment, "byte_ranges", 1),
    (token_alignment, "_to_row", 3),
    (token_alignment, "_compose", 1),
    (token_alignment, "count_links", 2),
]


def with_worker_crash(step, calls_before_crash, marker_file):
    call_counter = iter(range(sys.maxsize))

    def wrapper(*args):
        if (
            TaskContext.get().attemptNumber() == 0
            and next(call_counter) == calls_before_crash
        ):
            marker_file.touch()
            os._exit(1)
        return step(*args)

    return wrapper


def collect_results(documents, tokenizer_dir):
    a_file = tokenizer_dir / "byte_bpe_50k.json"
    b_file = tokenizer_dir / "piece_bpe_32k.model"

    def collect_alignment():
        alignment = token_alignment.align_tokenizers(
            documents, a_file, b_file, range_bytes=500
        )
        return (
            alignment.spelled()
            .join(alignment.support(), "document")
            .drop("document")
            .collect()
        )

    results = run_concurrently(
        documents.sparkSession,
        sentence_pieces.encode_pieces(documents, b_file, round_trip=True).collect,
        periodic_runs.collapse_periodic_runs(documents).collect,
        collect_alignment,
    )
    return list(map(sorted, results))


def assert_same_results_after_crashes(tokenizer_dir, work_dir):
    settings = {"spark.master": "local[4, 3]", "spark.sql.shuffle.partitions": "2"}
    spark = build_session(
        settings | {"spark.sql.warehouse.dir": str(work_dir / "warehouse")}
    )
    spark.sparkContext.setLogLevel("OFF")
    sentence_pieces.BLOCK_BYTES, sentence_pieces.BUCKET_BYTES = 8_000, 2_000
    # Synthetic texts that span one or more byte ranges and end in a periodic run.
    texts = [
        generate_text(seed, n_words) + " and so on" * 5
        for seed, n_words in zip(range(40), itertools.cycle((20, 300)))
    ]
    documents = make_documents(spark, list(enumerate(texts))).repartition(2)

    expected = collect_results(documents, tokenizer_dir)
    assert list(map(len, expected)) == [len(texts)] * 3
    for module, name, calls_before_crash in STEPS:
        setattr(
            module,
            name,
            with_worker_crash(
                getattr(module, name), calls_before_crash, work_dir / f"{name}.died"
            ),
        )
    assert collect_results(documents, tokenizer_dir) == expected


def test_results_are_unchanged_after_worker_crash_in_every_step(
    tokenizer_folder, tmp_path
):
    command = [sys.executable, "-m", __name__, str(tokenizer_folder), str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], timeout=600, check=True)
    assert {marker_file.stem for marker_file in tmp_path.glob("*.died")} == {
        name for _, name, _ in STEPS
    }


if __name__ == "__main__":
    assert_same_results_after_crashes(*map(Path, sys.argv[1:]))
