"""Tests for clinical job outputs, failure recovery, idempotency and input validation."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairloom import (
    ClinicalEdgeJob,
    CohortTooSmallError,
    FusionModel,
    MissingInputError,
    Tables,
    workspace,
)
from pairloom.analysis.quality import QUARANTINE_STATUSES, audit_facts
from pairloom.columns import X
from pairloom.plans import clinical
from pairloom.plans.knowledge_graph import KnowledgeGraph
from pairloom.queries.clinical import fusion_model
from pairloom.sources import sinks
from pairloom.sources.sinks import save_table
from pairloom.sources.tables import create_scratch_database


@pytest.fixture
def tables(spark, made_up_folder):
    return Tables.in_folder(spark, made_up_folder)


@pytest.fixture
def job(spark, tables, tmp_path):
    return ClinicalEdgeJob(
        tables, str(tmp_path), f"{create_scratch_database(spark)}.edges"
    )


def with_transformed_table(tables, name, transform):
    return Tables(
        tables.spark,
        lambda table: (
            transform(tables.read(table)) if table == name else tables.read(table)
        ),
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_failed_save_publishes_no_table_and_can_be_resumed(
    spark, job, tmp_path, monkeypatch
):
    def failing_save(edges, *args):
        save_table(
            edges.withColumn("check", F.assert_true(F.col(X) != 9, "lost the disk")),
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the disk"
    ):
        patch.setattr(clinical, "save_table", failing_save)
        job.run()
    assert not spark.catalog.tableExists(job.edge_table)
    export_mtimes = get_file_mtimes(tmp_path / "node_id_mappings")
    [csv_path] = [path for path in export_mtimes if path.suffix == ".csv"]
    assert "1000,1" in csv_path.read_text().splitlines()
    with pytest.raises(FileExistsError):
        replace(job).run()

    replace(job).resume()
    num_nodes = len(csv_path.read_text().splitlines())
    assert (
        job.edges().distinct().count()
        == job.edges().count()
        == num_nodes * (num_nodes - 1) // 2
    )
    assert get_file_mtimes(tmp_path / "node_id_mappings") == export_mtimes

    final_mtimes = get_file_mtimes(tmp_path)
    empty_catalog_job = replace(
        job, edge_table=f"{create_scratch_database(spark)}.edges"
    )
    for rerun in (replace(job), empty_catalog_job):
        rerun.resume()
        assert (
            rerun.edges().count() == num_nodes * (num_nodes - 1) // 2
            and get_file_mtimes(tmp_path) == final_mtimes
        )


def test_query_persists_model_to_output_folder_for_later_runs(
    spark, made_up_folder, tmp_path
):
    first_session = spark.newSession()
    second_session = spark.newSession()
    for session in (first_session, second_session):
        session.conf.set(workspace.OUTPUT_SETTING, str(tmp_path))
    with workspace.scratch_scope(first_session):
        loadings = [
            row.loading for row in fusion_model(first_session, made_up_folder).collect()
        ]
    model_path = workspace.latest_output_path(second_session, "concept_fusion_model")
    assert (
        model_path.startswith(str(tmp_path))
        and FusionModel.load(second_session, model_path).loadings == loadings
    )


def test_knowledge_graph_with_dangling_edge_is_not_published(spark, tmp_path):
    edges = workspace.create_small_table(
        spark, [(0, 1), (1, 7)], "subject_id bigint, object_id bigint"
    )
    with pytest.raises(ValueError, match="concept 7"):
        KnowledgeGraph(spark.range(2).toDF("concept_id"), edges).save(
            f"{tmp_path}/graph"
        )
    assert not get_file_mtimes(tmp_path)


def test_existing_edge_table_is_not_overwritten(spark, job, tmp_path):
    save_table(spark.range(3), job.edge_table)
    with pytest.raises(FileExistsError):
        job.run()
    with pytest.raises(FileNotFoundError):
        job.resume()
    assert spark.table(job.edge_table).count() == 3 and not get_file_mtimes(tmp_path)


def test_table_replacement_is_atomic_and_resumable(spark, job, monkeypatch):
    columns = [
        "x_node_id",
        "y_node_id",
        "chi_squared",
        "mutual_information",
        "ngd",
        "jlh",
    ]
    save_table(
        spark.range(3).select("id", "id", *[F.lit(0.5)] * 4).toDF(*columns),
        job.edge_table,
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(sinks, "point_table_at", None)
        replace(job, replace_table=True).run()
    assert spark.table(job.edge_table).count() == 3
    replace(job, replace_table=True).resume()
    num_nodes = job.dictionary().count()
    assert job.edges().count() == num_nodes * (num_nodes - 1) // 2


def test_resume_fails_when_facts_contain_new_concept(spark, job, tables):
    job.export_dictionary()
    modified_tables = with_transformed_table(
        tables, "drug_exposure", lambda df: df.replace(2000, 77, "drug_concept_id")
    )
    with pytest.raises(Exception, match="the dictionary lacks"):
        replace(job, tables=modified_tables).resume()
    assert not spark.catalog.tableExists(job.edge_table)


def test_undersized_cohort_fails_before_any_write(job, tables, tmp_path):
    with pytest.raises(CohortTooSmallError):
        replace(
            job, tables=with_transformed_table(tables, "person", lambda df: df.limit(0))
        ).run()
    assert not get_file_mtimes(tmp_path)


def test_audit_writes_each_row_to_exactly_one_partition(spark, tables, tmp_path):
    audit_facts(tables, str(tmp_path))
    usable = pq.read_table(tmp_path / "drug_exposure/destination=usable")
    quarantined = pq.read_table(tmp_path / "drug_exposure/destination=quarantine")
    assert set(quarantined["verdict"].to_pylist()) == set(QUARANTINE_STATUSES)
    assert set(usable["verdict"].to_pylist()) == {
        "ok",
        "off_roster",
        "unknown_concept",
        "wrong_domain",
        "retired",
    }
    source_df = tables.read("drug_exposure")
    written_df = spark.read.parquet(f"{tmp_path}/drug_exposure").select(
        source_df.columns
    )
    assert (
        written_df.exceptAll(source_df).isEmpty()
        and source_df.exceptAll(written_df).isEmpty()
    )


def test_audit_reports_missing_table_or_column(spark, tables, tmp_path):
    with pytest.raises(
        MissingInputError, match="drug_exposure lacks the column.* drug_concept_id"
    ):
        audit_facts(
            with_transformed_table(
                tables, "drug_exposure", lambda df: df.drop("drug_concept_id")
            ),
            str(tmp_path),
        )
    for empty_source in (
        Tables.in_folder(spark, str(tmp_path)),
        Tables.in_catalog(spark),
    ):
        with pytest.raises(
            MissingInputError, match="condition_occurrence does not exist"
        ):
            audit_facts(empty_source, str(tmp_path))
    assert not get_file_mtimes(tmp_path)
