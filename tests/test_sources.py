"""Tests for loading tables and request files. All requests are synthetic."""

import csv
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from specimenflow.sources.csv_records import MalformedCsvError, read_records
from specimenflow.sources.request_files import read_requests, run_request_ingestion
from specimenflow.sources.schemas import SchemaError, enforce_schema
from tests.compare import count_rows


def test_schema_error_lists_all_violations(clinic):
    invalid_df = clinic["patients"].drop("pnumber").withColumn("study_id", lit("KDCS"))
    with pytest.raises(
        SchemaError, match="patients: pnumber is missing; study_id is string"
    ):
        clinic.replace(patients=invalid_df)


def test_enforce_schema_upcasts_keys_and_keeps_extra_columns(clinic):
    patients_df = clinic["patients"].selectExpr(
        "int(id) AS id", "pnumber", "study_id", "1 AS ward"
    )
    assert enforce_schema(patients_df, "patients").dtypes == [
        *clinic["patients"].dtypes,
        ("ward", "int"),
    ]


def test_each_request_file_is_parsed_with_its_own_header(tmp_path, destination):
    folder = tmp_path / "requests"
    folder.mkdir()
    files = {
        "a [1] 50%.csv": 'Count,Remark,StudyNum,lbCollectionDate\n2,x," P,""1"" ",2020-1-2\n,x,,\n',
        "b.csv": "\ufeffStudyNum,lbCollectionDate,Count\r\n#Ž2,soon,1\r\n\r\n#Ž2,soon,1\r\n",
        "c.csv": 'lbCollectionDate,Count,StudyNum\n"2020-01-03 or\r\nso",many,P\\3',
        "d.csv": "Count,Remark,StudyNum,lbCollectionDate\n",
        "e.csv": "a.b,x,X,,Count,StudyNum,lbCollectionDate\n1,2,3,4,5,P6\n",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    assert sorted(
        count_rows(
            run_request_ingestion(str(folder), destination).read("pull_requests")
        )
    ) == [
        (1, ' P,"1" ', "2020-1-2", "2", date(2020, 1, 2), 2, None),
        (2, None, None, None, None, None, "no_patient"),
        (3, "#Ž2", "soon", "1", None, 1, "bad_date"),
        (4, "#Ž2", "soon", "1", None, 1, "bad_date"),
        (5, "P\\3", "2020-01-03 or\r\nso", "many", date(2020, 1, 3), None, "bad_count"),
        (6, "P6", None, "5", None, 5, "bad_date"),
    ]


def test_count_column_is_optional_unless_require_count_is_set(spark, tmp_path):
    file = tmp_path / "serum.csv"
    file.write_text("StudyNum,lbCollectionDate\nP1,2020-01-02\n")
    assert list(count_rows(read_requests(spark, str(file)))) == [
        (1, "P1", "2020-01-02", None)
    ]
    with pytest.raises(SchemaError, match="Count"):
        read_requests(spark, str(file), require_count=True)


def test_blank_or_missing_request_file_raises(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\n")
    with pytest.raises(SchemaError, match="header"):
        read_requests(spark, str(tmp_path / "blank.csv"))
    with pytest.raises(AnalysisException):
        read_requests(spark, str(tmp_path / "absent.csv"))


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("records", "problem"),
    [
        (b'P1,d,1\n"P2,d,1\nP3,d,1\nP4,d,1\n', "never closed"),
        (b'P1,d,1\n"P2,d,1\n"P3,d,1\nP4,d,1\n', "stray quote"),
        (b"P1,d,1\rP2,d,1\r\n", "carriage return"),
        ("Pé,d,1\n".encode("latin-1"), "not UTF-8"),
    ],
)
def test_malformed_file_raises_before_any_write(
    tmp_path, destination, records, problem
):
    file = tmp_path / "requests.csv"
    file.write_bytes(b"StudyNum,lbCollectionDate,Count\n" + records)
    with pytest.raises(MalformedCsvError, match=problem):
        run_request_ingestion(str(file), destination)
    assert not destination.folder.exists()


def test_file_with_mixed_line_endings_is_read_across_splits(
    spark, tmp_path, configure, many_partitions
):
    rng = random.Random(2)
    file = tmp_path / "large.csv"
    tokens = ["a", "é", ",", '"', "\r\n", "\n", "\n\n", "\r", " ", "\\"]
    rows = [
        (f"P{n}", "".join(rng.choices(tokens, k=n % 7)) or None, "2")
        for n in range(3000)
    ]
    with file.open("w", encoding="utf-8", newline="") as stream:
        stream.write("StudyNum,lbCollectionDate,Count\n")
        csv.writer(stream, lineterminator="\r\n").writerows(rows)
    configure({"spark.sql.files.maxPartitionBytes": "4001"})
    assert (
        read_records(spark, str(file))
        .select("place.file_block_start")
        .distinct()
        .count()
        > 8
    )
    assert sorted(count_rows(read_requests(spark, str(file)))) == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]
