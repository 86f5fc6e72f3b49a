"""End-to-end tests for the score jobs, from input CSV to output files."""

import csv

import pytest

from tallyframe.jobs import scores
from tests.helpers import (
    assert_rows_equal,
    list_data_files,
    collect_rows,
    snapshot_file_stats,
)

# Synthetic exam results.
SCORES_CSV = """\
gender,race/ethnicity,parental level of education,lunch,test preparation course,\
math score,reading score,writing score
f,all,"some, unfinished",no,no,8,1,1
f,all,"some, unfinished",no,no,100,2,1
f,all,"some, unfinished",no,no, 066 ,3,1
f,,"some, unfinished",no,no,20,4,1
m,"","some, unfinished",no,no,absent,5,1
"""

EXPECTED_WEIGHTED_MEANS = [
    ("gender", "f", 48.5),
    ("gender", "m", None),
    ("race_ethnicity", "all", 58.0),
    ("race_ethnicity", None, 20.0),
    ("race_ethnicity", "", None),
    ("parental_education", "some, unfinished", 48.5),
    ("lunch", "no", 48.5),
    ("test_preparation", "no", 48.5),
]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "scores.csv").write_text(SCORES_CSV)
    return str(tmp_path / "scores.csv")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_single_csv(directory):
    [path] = list_data_files(directory)
    return list(csv.reader(path.read_text().splitlines()))


def test_factor_means_export_writes_one_file_per_factor(spark, source, output):
    assert_rows_equal(
        scores.export_factor_means(spark, source, str(output)), EXPECTED_WEIGHTED_MEANS
    )
    assert len(list_data_files(output)) == 5
    assert read_single_csv(output / "factor=gender") == [
        ["level", "mean"],
        ["f", "48.5"],
        ["m", ""],
    ]


def test_factors_are_selected_by_name_and_slash_does_not_nest_partitions(
    spark, tmp_path, output
):
    (tmp_path / "other.csv").write_text(
        "art score,town/country,math score\n1,town,50\n"
    )
    means_df = scores.export_factor_means(
        spark, str(tmp_path / "other.csv"), str(output)
    )
    assert collect_rows(means_df) == [("town/country", "town", 50.0)]
    assert [path.parent.parent for path in list_data_files(output)] == [output]


def test_cube_export_maps_columns_by_position_and_writes_one_sorted_file(
    spark, tmp_path, output
):
    (tmp_path / "renamed.csv").write_text(
        "a,b,c,d,e,f,g,h\n" + SCORES_CSV.split("\n", 1)[1]
    )
    cube = collect_rows(
        scores.export_score_cube(spark, str(tmp_path / "renamed.csv"), str(output))
    )
    assert ("ALL",) * 5 + (31, 4, 48.5) in [row[:8] for row in cube]
    assert read_single_csv(output)[0][:2] == ["gender", "race_ethnicity"]
    assert cube == sorted(
        cube, key=lambda row: [(level is not None, level) for level in row[:5]]
    )


def test_marginals_are_computed_from_saved_cube(spark, source, output):
    assert_rows_equal(
        scores.export_cube_marginals(spark, source, str(output)),
        EXPECTED_WEIGHTED_MEANS,
    )
    assert len(list_data_files(output / scores.CUBE_DIR)) == 1
    assert len(list_data_files(output / scores.MEANS_DIR)) == 5


def test_saved_cube_distinguishes_subtotals_from_level_named_all(spark, source, output):
    unweighted = [
        (factor, level, 39.0 if mean == 48.5 else mean)
        for factor, level, mean in EXPECTED_WEIGHTED_MEANS
    ]
    assert_rows_equal(
        scores.export_mean_of_cell_means(spark, source, str(output)), unweighted
    )
    assert ["all"] * 5 + ["31"] in [
        row[:6] for row in read_single_csv(output / scores.CUBE_DIR)
    ]


@pytest.mark.parametrize(
    ("job", "taken"),
    [
        (scores.export_factor_means, ""),
        (scores.export_score_cube, ""),
        (scores.export_cube_marginals, scores.MEANS_DIR),
        (scores.export_mean_of_cell_means, scores.MEANS_DIR),
    ],
)
def test_job_fails_before_writing_if_output_exists(spark, source, output, job, taken):
    (output / taken).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        job(spark, source, str(output))
    assert list_data_files(output) == []


def test_cell_medians_use_numeric_order_and_are_overwritten_on_rerun(
    spark, source, output
):
    def export_medians(**options):
        return scores.export_cell_stats(spark, source, str(output), **options).select(
            "median"
        )

    assert collect_rows(export_medians()) == [(20.0,), (66.0,), (None,)]
    assert collect_rows(export_medians(target="reading score")) == [
        (4.0,),
        (2.0,),
        (5.0,),
    ]
    assert len(read_single_csv(output)) == 4


@pytest.mark.parametrize("target", ["art_score", "gender"])
def test_target_must_be_an_existing_score_column(spark, source, output, target):
    with pytest.raises(ValueError, match="not one of the scores"):
        scores.export_score_cube(spark, source, str(output), target=target)


def test_export_does_not_overwrite_non_report_paths(spark, source, tmp_path):
    for existing_path in (source, str(tmp_path)):
        with pytest.raises(FileExistsError):
            scores.export_level_stats(spark, source, existing_path)
    assert (tmp_path / "scores.csv").read_text() == SCORES_CSV


def test_rerun_overwrites_level_stats(spark, source, output):
    scores.export_level_stats(spark, source, str(output), target="writing_score")
    assert_rows_equal(
        scores.export_level_stats(spark, source, str(output)).drop("variance"),
        EXPECTED_WEIGHTED_MEANS,
    )
    assert read_single_csv(output)[0] == ["factor", "level", "mean", "variance"]


def test_report_is_consistent_and_rerun_overwrites_all_outputs(spark, source, output):
    assert collect_rows(scores.write_score_report(spark, source, str(output))) == [
        (8, 8, 8)
    ]
    first_run_stats = snapshot_file_stats(output)
    assert collect_rows(scores.write_score_report(spark, source, str(output))) == [
        (8, 8, 8)
    ]
    assert not first_run_stats.keys() & snapshot_file_stats(output).keys()
    row_counts = {
        directory.name: len(read_single_csv(directory)) - 1
        for directory in output.iterdir()
    }
    assert row_counts == {
        scores.PROFILE_DIR: 8,
        scores.LEVELS_DIR: 8,
        scores.CELL_STATS_DIR: 3,
        scores.STACKED_STATS_DIR: 8,
        scores.LOOKUP_STATS_DIR: 8,
    }
