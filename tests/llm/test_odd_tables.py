"""Test every operator and pipeline stage on nulls, duplicate rows, conflicting column names and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pairloom.llm import recipe
from pairloom.llm.decontamination import find_contamination
from pairloom.llm.periodic_runs import collapse_periodic_runs
from pairloom.llm.quality_rules import apply_quality_rules
from pairloom.llm.repeated_passages import remove_repeated_passages
from pairloom.llm.sentence_pieces import decode_pieces, encode_pieces
from pairloom.llm.sharding import hilbert_shards
from pairloom.llm.simhash import near_duplicate_groups
from pairloom.llm.site_quality import fit_quality_classifier, score_quality
from pairloom.llm.token_alignment import align_tokenizers
from pairloom.llm.token_packing import read_packed_tokens, write_packed_tokens
from pairloom.llm.toxicity import fit_toxicity_chain
from pairloom.llm.warc import WarcOptions, read_warc, write_warc
from pairloom.workspace import materialize, new_scratch_path, create_small_table
from tests.frames import get_physical_plan
from tests.llm.corpus import generate_text

ROWS = [
    (None, None, None, None),
    (None, generate_text(0, 60), "web", "en"),
    (1, "", "", ""),
    *[(2, generate_text(2, 60), "web", None)] * 3,
    (2, generate_text(3, 60), None, "en"),
    (2**63 - 1, generate_text(4, 50_000), "web", "en"),
    (-(2**63), "short", "books", "de"),
]
ID_COUNTS = Counter(row[0] for row in ROWS)

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    kept n_words size copies copy target shard slot fingerprint component_id contaminated spans is_toxic key line host
    count weight rank row rest document _key _found _salt _range _serial _position _original _plan odd.name
    runs _scan ids block bucket context part parts start
""".split()

PASSTHROUGH_OPERATORS = (
    "quality",
    "sharding",
    "mixing",
    "toxicity",
    "passages",
    "contamination",
    "runs",
    "decoding",
)
REPORTING_OPERATORS = (
    "tokens",
    "simhash",
    "warc",
    "site_quality",
    "pieces",
    "alignment",
)
STAGES = dict(corpus_pipeline.STAGES)


def operators(spark, tokenizer_folder):
    tokenizer_file = tokenizer_folder / "byte_bpe_50k.json"
    model_file = tokenizer_folder / "piece_bpe_32k.model"

    def make_labels(documents):
        return documents.select(
            "doc_id", F.when(F.col("lang") != "de", F.length("text") % 2).alias("label")
        )

    def round_trip_tokens(documents):
        path = new_scratch_path(spark, "tokens")
        write_packed_tokens(documents, path, tokenizer_file, end_id=0)
        return read_packed_tokens(spark, path)

    def round_trip_warc(documents):
        path = new_scratch_path(spark, "warc")
        renames = {"doc_id": "page_id", "source": "url", "text": "html"}
        write_warc(
            documents.withColumnsRenamed(renames), path, WarcOptions(min_shards=2)
        )
        return read_warc(spark, path).withColumnRenamed("page_id", "doc_id")

    def score_site_quality(documents):
        return score_quality(
            documents,
            fit_quality_classifier(documents, make_labels(documents), "label"),
            "source",
            "lang",
        )

    return {
        "quality": apply_quality_rules,
        "tokens": round_trip_tokens,
        "simhash": near_duplicate_groups,
        "sharding": lambda documents: hilbert_shards(documents, ["source", "lang"], 3),
        "warc": round_trip_warc,
        "mixing": recipe.standard_mix,
        "site_quality": score_site_quality,
        "toxicity": lambda documents: fit_toxicity_chain(
            documents, make_labels(documents), ["label"]
        ).score(documents),
        "passages": remove_repeated_passages,
        "contamination": lambda df: find_contamination(
            df, df.selectExpr("1 item_id", "lang text")
        ),
        "runs": collapse_periodic_runs,
        "pieces": lambda documents: encode_pieces(documents, model_file),
        "decoding": lambda df: decode_pieces(
            df.withColumn("ids", F.array(F.length("lang"))), model_file
        ),
        "alignment": lambda documents: align_tokenizers(
            documents, tokenizer_file, model_file
        ).spelled(),
    }


@pytest.fixture(scope="module", params=["odd", "empty"])
def table(request, spark):
    schema = "doc_id long, text string, source string, lang string"
    df = create_small_table(spark, ROWS if request.param == "odd" else [], schema)
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return materialize(df.withColumns(extra_columns))


@pytest.fixture(scope="module")
def results(spark, table, tokenizer_folder, made_up_corpus):
    """Yield a future of (DataFrame, collected rows) for each operator and stage.

    They run concurrently because each one leaves most cores idle on small tables.
    """

    def run_and_collect(step, *args):
        df = step(*args)
        return df, df.collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(run_and_collect, step, table)
            for name, step in operators(spark, tokenizer_folder).items()
        }
        yield futures | {
            stage: pool.submit(run_and_collect, stage, spark, table, made_up_corpus)
            for stage in STAGES.values()
        }


@pytest.mark.parametrize("name", [*PASSTHROUGH_OPERATORS, *REPORTING_OPERATORS])
def test_operator_returns_each_row_once_and_preserves_passthrough_columns(
    results, table, name
):
    df, rows = results[name].result()
    assert Counter(row.doc_id for row in rows) == (
        Counter() if table.isEmpty() else ID_COUNTS
    )
    assert len(set(df.columns)) == len(df.columns)
    if name in PASSTHROUGH_OPERATORS:
        preserved_columns = [
            column
            for column, dtype in df.dtypes
            if column in CONFLICTING_COLUMNS and dtype == "string"
        ]
        assert (
            set(table.columns) <= set(df.columns)
            and len(preserved_columns) >= len(CONFLICTING_COLUMNS) - 3
        )
        assert all(
            row[column] == "mine" and row.tags == {"a": 1}
            for row in rows
            for column in preserved_columns
        )


@pytest.mark.parametrize("name", ["quality", "sharding", "mixing"])
def test_native_operators_avoid_python_udfs_and_cross_joins(results, name):
    plan = get_physical_plan(results[name].result()[0])
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_schema_and_column_values(results, table, name):
    df, rows = results[STAGES[name]].result()
    added = ("shard", "slot", "curve_index") if name == "sharding" else ()
    assert [field for field in df.dtypes if field[0] not in added] == [
        f for f in table.dtypes if f[0] not in added
    ]
    assert all(
        row[column] == "mine"
        for row in rows
        for column in CONFLICTING_COLUMNS
        if column not in added
    )
    # Mixing emits three copies of each small source's only row. The web target is 122 words below that source's
    # total, and the sample gets closest to it by dropping the 60-word row that is drawn last.
    expected = {
        "quality_rules": 6,
        "near_duplicates": 6,
        "decontamination": 9,
        "mixing": 3 + 3 + 4,
        "sharding": 9,
    }
    assert len(rows) == (0 if table.isEmpty() else expected[name])
