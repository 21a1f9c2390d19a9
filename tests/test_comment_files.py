"""Tests for comment file validation and loading, using Python's CSV reader as the reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from moodtide.session import create_small_dataframe
from moodtide.sources import comment_files, schemas
from moodtide.sources.inputs import Inputs
from tests import brute_force, odd_data
from tests.support import assert_same_rows, rows, stored


def parse_files(files):
    return [brute_force.parse_file(name, body) for name, body in dict(files).items()]


def assert_loaded(spark, output_dir, files):
    parsed_files = parse_files(files)
    bodies = dict(files)
    expected_quarantined = [
        {
            "file_name": report["file_name"],
            "reason": report["status"],
            "body": bodies[report["file_name"]],
        }
        for report, _ in parsed_files
        if report["status"] != "ok"
    ]
    assert_same_rows(
        stored(spark, output_dir, "file_comments"),
        [record for _, records in parsed_files for record in records],
    )
    assert_same_rows(
        stored(spark, output_dir, "quarantined_files"), expected_quarantined
    )


@pytest.fixture(params=["odd_dir", "data_dir"])
def delivered(request, spark):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, [
        tuple(row.values()) for row in rows(Inputs(spark, input_dir).comment_files())
    ]


FIELDS = st.text('가 ,"\\\n\r', max_size=4) | st.sampled_from(
    ["1", " -2", "NA", odd_data.VALID_TIMESTAMP]
)
RECORDS = st.tuples(FIELDS, FIELDS, FIELDS, st.just("1"), st.just("+0")) | st.lists(
    FIELDS, max_size=5
)
BODIES = st.builds(
    odd_data.csv_text,
    st.just(schemas.REQUIRED_COMMENT_FIELDS),
    st.lists(RECORDS),
    st.sampled_from(["\n", "\r\n"]),
)


@given(bodies=st.lists(BODIES, min_size=8))
def test_parsing_matches_python_csv_reader_for_well_formed_files(spark, bodies):
    files = [(str(index), body) for index, body in enumerate(bodies)]
    validated_df = comment_files.validate_files(
        create_small_dataframe(spark, files, schemas.COMMENT_FILES)
    )
    expected_reports, records_per_file = zip(*parse_files(files))
    assert_same_rows(
        validated_df.select(*comment_files.REPORT_COLUMNS), expected_reports
    )
    assert_same_rows(
        comment_files.get_accepted_records(validated_df),
        [record for records in records_per_file for record in records],
    )
