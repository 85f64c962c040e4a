"""Test the jobs end to end, from CLI arguments to output files."""

import pytest
from pyspark.errors import AnalysisException

from basketlab import current_version, read_baskets
from basketlab.cli import build_parser, main
from basketlab.plans import basket_tables, state_patterns
from basketlab.scaling.limits import create_local_df
from tests.helpers import TREES, assert_rows_equal, read_text_lines

MINING_ARGS = ["--n", "2", "--support", "0.3", "--confidence", "0.75"]


@pytest.fixture
def paths(spark, tmp_path):
    (tmp_path / "trees.data").write_text("\n".join(TREES))
    return ["--path", f"{tmp_path}/trees.data", "--output", f"{tmp_path}/out"]


@pytest.mark.parametrize(
    "command, expected",
    [
        (
            ["head_report", "--n", "2"],
            ["0,alder,['n1', 'n2', 'n3']", "1,birch,['n1', 'n2']"],
        ),
        (["itemset_report", *MINING_ARGS], ["['n1', 'n2', 'n3'],3", "['n1', 'n2'],4"]),
        (
            ["rule_report", *MINING_ARGS],
            ["['n1', 'n3'],['n2'],1.0", "['n2', 'n3'],['n1'],1.0"],
        ),
        (
            ["interest_report", *MINING_ARGS],
            ["['n1', 'n3'],['n2'],1.0,4,0.5", "['n1', 'n2'],['n3'],0.75,3,0.375"],
        ),
    ],
)
def test_reports_are_written_in_rank_order(paths, tmp_path, command, expected):
    main(command + paths)
    assert read_text_lines(tmp_path / "out" / "report") == expected


def test_second_load_replaces_table(spark, paths, trees, tmp_path):
    for _ in range(2):
        main(["load_basket_table", *paths])
    version_path = current_version(spark, f"{tmp_path}/out/baskets")
    assert version_path.endswith("version-2")
    assert_rows_equal(spark.read.parquet(version_path), trees.collect())


def test_existing_output_is_never_overwritten(paths, tmp_path):
    (tmp_path / "out" / "report").mkdir(parents=True)
    (tmp_path / "out" / "report" / "notes").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        main(["head_report", "--n", "2", *paths])
    assert (tmp_path / "out" / "report" / "notes").read_text() == "kept"


def test_seed_states_missing_from_input_are_logged(spark, paths, tmp_path, caplog):
    (tmp_path / "list.csv").write_text("pos,state\n0,n1\n1,s1\n2,ghost\n")
    options = ["--state-list", f"{tmp_path}/list.csv", "--k", "3", "--seed", "1"]
    main(["final_classes", *paths, *options, "--result", f"{tmp_path}/result"])
    expected = [("n1", "n1", 1, 2, True), ("s1", "s1", 1, 2, True)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert "ghost" in caplog.text


def test_query_pairs_can_be_read_from_parquet(spark, paths, tmp_path):
    pairs_df = create_local_df(spark, [("n1", "s2")], "state_a string, state_b string")
    pairs_df.write.parquet(f"{tmp_path}/pairs")
    options = ["--pairs", f"{tmp_path}/pairs", "--result", f"{tmp_path}/result"]
    main(["pair_distances", *paths[:2], *options])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [("n1", "s2", 8)])


def test_help_describes_jobs_and_analyses():
    help_text = build_parser().format_help()
    assert "interest_report" in help_text and "stream_outing_baskets" in help_text


def test_every_line_is_stored_as_clean_or_quarantined(spark, awkward, tmp_path):
    errors_df = basket_tables.basket_line_validation(
        spark, awkward.folder, str(tmp_path)
    )
    invalid_positions = {row["line_pos"] for row in errors_df.collect()}
    for verdict, is_invalid in [("clean", False), ("quarantined", True)]:
        partition_df = spark.read.parquet(f"{tmp_path}/lines/verdict={verdict}").drop(
            "problems"
        )
        lines = awkward.rows("FROM plant_lines")
        assert_rows_equal(
            partition_df,
            [row for row in lines if (row[0] in invalid_positions) == is_invalid],
        )


def test_basket_files_round_trip_and_account_for_all_sightings(
    spark, awkward, tmp_path
):
    rows = basket_tables.baskets_from_sightings(
        spark, awkward.folder, str(tmp_path)
    ).collect()
    expected = [(row["plant"], row["line"].split(",")[1:]) for row in rows]
    assert_rows_equal(read_baskets(spark, f"{tmp_path}/baskets"), expected)
    valid_count = sum(row["sighting_count"] for row in rows)
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert valid_count + quarantined_count == len(
        awkward.rows("SELECT DISTINCT sighting_id FROM sightings")
    )


def test_second_mining_run_replaces_published_tables(spark, awkward, tmp_path):
    first_run_rows = state_patterns.all_rule_interests(
        spark, awkward.folder, str(tmp_path)
    ).collect()
    assert_rows_equal(
        state_patterns.all_rule_interests(spark, awkward.folder, str(tmp_path)),
        first_run_rows,
    )
    version_path = current_version(spark, str(tmp_path))
    assert version_path.endswith("version-2") and spark.read.parquet(
        f"{version_path}/rules"
    ).count() == len(first_run_rows)
    assert_rows_equal(
        spark.read.json(f"{version_path}/run.json"), [(len(awkward.lines), 0.3, 0.1)]
    )


def test_refreshed_itemset_table_reflects_revisions(spark, awkward, tmp_path):
    changes_df = state_patterns.itemset_refresh_after_revisions(
        spark, awkward.folder, str(tmp_path)
    )
    rows = changes_df.collect()
    assert {row["status"] for row in rows} == {"kept", "entered", "left"}
    expected = [
        (items.split(","), freq_after)
        for items, _, freq_after, status in rows
        if status != "left"
    ]
    assert_rows_equal(
        spark.read.parquet(current_version(spark, f"{tmp_path}/itemsets")), expected
    )
