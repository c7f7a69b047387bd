"""Plan checks: rules stay JVM-side, bytes stay out of shuffles, scans read only what they need."""

from __future__ import annotations

import re
from uuid import uuid4

import pytest

from shelfmark.operators import records
from shelfmark.plans import extraction, publishing, reports


def formatted_plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(plan: str) -> list[str]:
    """Details of the shuffles that joins and aggregations require (not deliberate repartitions)."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Exchange") and "Input" in b and "ENSURE_REQUIREMENTS" in b]


def test_rule_operators_use_no_python_beyond_expansion(spark, sf001):
    for query in (extraction.classify_entries, extraction.filter_relevant, extraction.flag_unsafe_paths,
                  extraction.derive_paths):
        plan = formatted_plan(query(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        # The expansion is staged before the rules run; at most its own Python stage may show.
        assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.M)) <= 1


def test_pure_table_queries_use_no_python(spark, sf001):
    for query in (extraction.assign_packages, extraction.route_sources, reports.package_id_collisions,
                  publishing.portal_orphans, publishing.portal_count_drift, publishing.datasets_per_package):
        plan = formatted_plan(query(spark, sf001))
        assert "Python" not in plan and "MapInArrow" not in plan


def test_bytes_stay_out_of_shuffles(spark, sf001):
    # Spreading a small intake and the members of one archive move bytes on purpose; the
    # shuffles of grouping and joining must not.
    checked = 0
    for query in (extraction.summarize_sources, extraction.group_packages, reports.outcome_counts_by_reason):
        for block in exchange_inputs(formatted_plan(query(spark, sf001))):
            assert "content" not in block.split("Input")[1].split("\n")[0]
            checked += 1
    assert checked > 0


def test_languages_are_found_where_the_texts_lie(spark, sf001):
    plan = formatted_plan(extraction.map_language_uris(spark, sf001))
    assert "Join" not in plan and not exchange_inputs(plan)


@pytest.mark.parametrize("query", [reports.language_mix_per_package, reports.creator_index, extraction.build_resources])
def test_records_are_parsed_and_built_in_one_pass(spark, sf001, query):
    plan = formatted_plan(query(spark, sf001))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M)) == 2  # the parse and the language
    assert not re.search(r"ReadSchema: struct<[^\n]*\btext:", plan)  # no text was staged


def test_runs_with_several_outputs_stage_no_text(spark, sf001):
    run = extraction.Extraction(spark, sf001).materialize()
    for df in (run.resources, run.outcome_rows):
        plan = formatted_plan(df)
        assert "ArrowEvalPython" not in plan and not re.search(r"ReadSchema: struct<[^\n]*\btext:", plan)


def test_outcomes_join_nothing(spark, sf001):
    assert "Join" not in formatted_plan(extraction.Extraction(spark, sf001).materialize().outcome_rows)


def test_records_stay_where_they_lie_when_packages_have_winners(spark, sf001):
    found = extraction.Extraction(spark, sf001).materialize().resources
    named = spark.range(5000).selectExpr("concat('/in/', id, '/', greatest(id, 9), '.zip') AS source_path")  # ten share a package
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # all paths are more, those that lose their package less
    try:
        shuffled = exchange_inputs(formatted_plan(records.manifest_records(named, found)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled and not any(re.search("entry_order|record|extras", block) for block in shuffled)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = formatted_plan(extraction.assign_packages(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<source_path:string>"]
    plan = formatted_plan(publishing.portal_orphans(spark, sf001))
    assert all("content" not in s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan))


def test_fetching_from_a_stored_intake_moves_no_archive(spark, sf001):
    table = f"intake_{uuid4().hex}"
    key = lambda df: sorted((r["manifest_id"], r["record_pos"], r["error_code"] or "", bytes(r["content"] or b"")) for r in df.collect())
    want = key(publishing.fetch_content(spark, sf001))
    assert key(publishing.fetch_from_stored_intake(spark, sf001, table)) == want  # stores the table
    again = publishing.fetch_from_stored_intake(spark, sf001, table)
    lines = again._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and table in line)
    above, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            above.append(re.search("[A-Z][A-Za-z]+", line)[0])
            level = depth(line)
    until = above[:above.index("MapInArrow")]
    assert "ShuffledHashJoin" in until and "Exchange" not in until
    assert key(again) == want
    spark.sql(f"DROP TABLE {table}")
