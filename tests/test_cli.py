"""Test the command-line interface."""

import pytest

from pairloom import MinedGraph
from pairloom.cli import main
from pairloom.queries.index import all_queries
from pairloom.queries.inputs import create_clinical_catalog


def test_mine_accepts_custom_node_and_occurrence_columns(
    spark, made_up_folder, tmp_path
):
    columns = ["--node-column", "l_partkey", "--occurrence-column", "l_orderkey"]
    options = ["--scores", "ngd", "--top-n", "1", "--observed-only", "--symmetric"]
    main(
        [
            "mine",
            "lineitem",
            "--tables",
            made_up_folder,
            "--output",
            f"{tmp_path}/graph",
            *columns,
            *options,
        ]
    )
    graph = MinedGraph.load(spark, f"{tmp_path}/graph")
    assert graph.edges.columns == ["x_node_id", "y_node_id", "ngd", "sim_score"]
    assert graph.edges.count() == graph.dictionary.count() == 60
    assert graph.embeddings is None


def test_clinical_edges_reads_and_writes_catalog_tables(
    spark, made_up_folder, tmp_path
):
    database = create_clinical_catalog(spark, made_up_folder)
    table = f"{database}.pairs"
    main(
        [
            "clinical-edges",
            "--database",
            database,
            "--output",
            str(tmp_path),
            "--edge-table",
            table,
            "--resume",
        ]
    )
    assert spark.table(table).columns == [
        "x_node_id",
        "y_node_id",
        "chi_squared",
        "mutual_information",
        "ngd",
        "jlh",
    ]


def test_rejects_existing_output_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "clinical-graph",
                "--tables",
                f"{tmp_path}/nowhere",
                "--output",
                str(tmp_path),
            ]
        )
    assert capsys.readouterr().err == f"pairloom: {tmp_path} already exists\n"


def test_query_writes_result(spark, made_up_folder, tmp_path):
    main(
        [
            "query",
            "cohort_size_roster",
            "--tables",
            made_up_folder,
            "--output",
            f"{tmp_path}/size",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/size").collect() == [(327,)]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
