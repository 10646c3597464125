"""Check physical plans for redundant text scans, redundant shuffles and Python execution."""

import re

import pytest
from pyspark.sql.functions import lit

from pricepanel.llm import mixing, queries, repeats, simhash


def mixed(docs):
    return mixing.plan_mix(docs, lit(1)).texts(docs)


def shared_passages(docs):
    return repeats.remove_repeats(docs, shared_words=51)


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "operator",
    [simhash.drop_near_duplicates, repeats.remove_repeats, mixed, shared_passages],
)
def test_texts_are_scanned_and_shuffled_once_for_all_joins(
    spark, sample_dir, session_settings, operator
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plan = get_executed_plan(operator(queries.load(spark, sample_dir, "documents")))
    assert plan.count("documents.parquet") == 1
    assert "hashpartitioning(key" in plan and "hashpartitioning(cast(key" not in plan


def test_source_mix_plan_has_no_python_operators(spark, sample_dir):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        get_executed_plan(queries.source_mix(spark, sample_dir)),
    )
