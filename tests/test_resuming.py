"""Test that a mining job resumes from the stages saved in its work folder only if its input is unchanged."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pairloom import NGD, BigramEncoder, Score, mine_graph
from pairloom.columns import NODE
from pairloom.plans import mining
from pairloom.queries import terms
from pairloom.queries.inputs import rename_term_columns, mentions
from pairloom.sources.stages import Stages, fingerprint
from tests.comparison import assert_same_table, run_sql
from tests.frames import by_pair, make_incidence

STOP_AFTER_COUNTING_SCRIPT = """
import sys
from pairloom.plans import mining
from pairloom.queries.inputs import mentions
from pairloom.session import build_session

tables, work_folder, own = sys.argv[1:]
settings = {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "3", "spark.sql.warehouse.dir": own}
mining.mine_edges = lambda counts, options: sys.exit(17)
mining.mine_graph(mentions(build_session(settings), tables), top_n=5, work_folder=work_folder)
"""


def test_second_process_skips_completed_stages(
    spark, made_up_folder, tmp_path, monkeypatch
):
    work_folder = f"{tmp_path}/work"
    command = [
        sys.executable,
        "-c",
        STOP_AFTER_COUNTING_SCRIPT,
        made_up_folder,
        work_folder,
        f"{tmp_path}/first",
    ]
    assert (
        subprocess.run(command, cwd=Path(__file__).parents[1], timeout=600).returncode
        == 17
    )

    df = mentions(spark, made_up_folder).repartition(3)
    expected = run_sql(terms.MINE_GRAPH_SQL, made_up_folder)
    for completed_steps in (
        ("build_dictionary", "count_cooccurrence"),
        ("load_counts", "mine_edges"),
    ):
        for step in completed_steps:
            monkeypatch.setattr(mining, step, None)
        graph = mine_graph(
            df, top_n=5, encoder=BigramEncoder(), work_folder=work_folder
        )
        assert_same_table(rename_term_columns(graph.edges).toArrow(), expected, 1e-7)


def test_counts_are_reused_when_options_change_but_not_when_input_changes(
    spark, tmp_path
):
    def run_mining(rows, score, **options):
        graph = mine_graph(
            make_incidence(spark, rows),
            scores=[score],
            work_folder=str(tmp_path),
            **options,
        )
        stage_counts = [
            len(list(tmp_path.glob(f"{name}-*"))) for name in ("counts", "edges")
        ]
        return sorted(by_pair(graph.edges)), stage_counts

    rows = [(1, 1), (2, 1), (2, 2), (3, 3)]
    inverse_frequency = Score(NGD.name, lambda fx, fy, fxy, n: 1 / fy)
    assert run_mining(rows, NGD, top_n=1) == ([(1, 2), (2, 3)], [1, 1])
    assert run_mining(rows, inverse_frequency, top_n=1) == ([(1, 3), (2, 3)], [1, 2])
    assert run_mining([*rows, (3, 4), (3, 5)], inverse_frequency, top_n=1) == (
        [(1, 2), (2, 3)],
        [2, 3],
    )


def test_failed_stage_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(df, path):
        df.write.parquet(f"{path}/first")
        raise OSError("lost the disk")

    with pytest.raises(OSError, match="lost the disk"):
        Stages(spark, str(tmp_path), {}).run(
            "stage", lambda: spark.range(3), write_then_fail, None
        )
    assert not list(tmp_path.iterdir())


def test_fingerprint_detects_row_changes_and_ignores_row_order(spark):
    df = make_incidence(spark, [(1, 2), (3, 4), (3, 4)])
    changed_dfs = (
        df.distinct(),
        df.replace(1, 5, NODE),
        make_incidence(spark, [(1, 4), (3, 2), (3, 4)]),
        df.limit(0),
    )
    assert (
        fingerprint(df)
        == fingerprint(df.orderBy(F.desc(NODE)))
        not in map(fingerprint, changed_dfs)
    )
