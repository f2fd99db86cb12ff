"""Tests that physical plans scale to large inputs and that skewed groups have linear cost."""

import pytest

from marketloom.llm import queries, simhash
from marketloom.llm.substring_dedup import DuplicatePassageFinder
from marketloom.workspace import Scratch
from tests.llm.support import TextGenerator, make_documents_df
from tests.support import make_df, collect_sorted_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.packed_pieces,
        queries.quality_scores,
        queries.personal_data,
    ],
)
def test_per_document_queries_use_single_pruned_scan_without_shuffle(
    spark, sample_root, query
):
    plan = get_physical_plan(query(spark, str(sample_root / "sf0.001")))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_duplicates,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.benchmark_contamination,
    ],
)
def test_plans_avoid_cross_joins_row_udfs_and_single_partitions(
    spark, sample_root, as_if_large, monkeypatch, query
):
    plans, original_table_method = [], Scratch.table
    monkeypatch.setattr(
        Scratch,
        "table",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_table_method(scratch, df),
    )
    plans.append(get_physical_plan(query(spark, str(sample_root / "sf0.001"))))
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert not any(operator in plan for plan in plans)


def test_passage_shared_by_all_documents_yields_one_match_per_duplicate(spark):
    passage = TextGenerator(1).text(60)
    matches_df = DuplicatePassageFinder().find(
        make_documents_df(
            spark, ((doc_id, f"{doc_id} {passage}") for doc_id in range(2000))
        )
    )
    assert collect_sorted_rows(matches_df, "doc_id", "source_doc_id") == [
        (doc_id, 0) for doc_id in range(1, 2000)
    ]


def test_dense_fingerprint_cluster_yields_spanning_forest(spark):
    fingerprints_df = make_df(
        spark, "fingerprint long", [(1 << bit,) for bit in range(63)]
    )
    assert (
        len(
            collect_sorted_rows(
                simhash.find_near_duplicate_edges(
                    fingerprints_df, max_distance=3, key_blocks=3, bucket_limit=2048
                )
            )
        )
        == 62
    )
