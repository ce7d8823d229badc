"""Tests for the physical plans of the LLM jobs."""

import re

import pytest

import corpus_pipeline
from touchline import workspace
from touchline.llm import jobs


@pytest.fixture
def plans_of(spark, small_dir, capsys, monkeypatch):
    """Capture the physical plans of a job's result and staged DataFrames, with input repartitioning disabled."""
    original_stage = workspace._stage

    def explain_and_stage(df, owner):
        df.explain("formatted")
        return original_stage(df, owner)

    def capture_plans(job) -> str:
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(workspace, "_stage", explain_and_stage)
    monkeypatch.setattr(jobs, "spread", lambda df: df)
    return capture_plans


@pytest.mark.parametrize(
    "job, uses_python",
    [
        (jobs.quality_votes, False),
        (jobs.source_mix, False),
        (jobs.simhash_groups, True),
        (jobs.lattice_scores, True),
        (jobs.quality_ranking, True),
        (jobs.tokenizer_alignment, True),
        (jobs.benchmark_contamination, False),
        (jobs.source_divergence, True),
    ],
)
def test_jobs_do_not_shuffle_text_and_use_python_only_where_expected(
    plans_of, job, uses_python
):
    plans = plans_of(job)
    assert not re.search(
        r"Exchange\nInput .*\b(text|words|data)#\d+\b|CartesianProduct|NestedLoop",
        plans,
    )
    assert bool(re.search(r"\) \w*(Python|Pandas|Arrow)", plans)) == uses_python


@pytest.mark.parametrize(
    "name, uses_python",
    [("quality_rules", False), ("source_mixing", False), ("bpe_encoding", True)],
)
def test_pipeline_stages_do_not_shuffle_text(plans_of, configure, name, uses_python):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    if name == "quality_rules":
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = plans_of(
        lambda spark, data_dir: stage_fn(
            spark, jobs.read_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert not re.search(
        r"Exchange\nInput .*\btext#\d+\b|CartesianProduct|NestedLoop", plans
    )
    assert bool(re.search(r"\) \w*(Python|Pandas|Arrow)", plans)) == uses_python


def test_bpe_round_trip_uses_one_python_pass_and_no_shuffle(plans_of):
    plans = plans_of(jobs.bpe_round_trip)
    assert plans.count(") ArrowEvalPython") == 1 and "Exchange" not in plans


def test_rank_pairs_are_range_partitioned_before_ranking(plans_of):
    plans = plans_of(jobs.repeated_passages)
    assert (
        len(
            re.findall(
                r"rangepartitioning\(rank#\w+ ASC NULLS FIRST, next_rank#", plans
            )
        )
        > 1
    )
