from specimenflow.sources.csv_records import read_records
from tests.test_streaming import count_shuffled_or_written_rows


def test_shuffles_only_lines_of_multiline_records(spark, tmp_path):
    records = [[str(n), '"a ""b"""'] for n in range(20_000)]
    records[250][1] = '"' + "line\n" * 600 + '"'
    records[9000][1] = '"one\n\n""two"""'
    path = tmp_path / "notes.csv"
    path.write_text("".join(",".join(record) + "\n" for record in records))
    dfs = []
    assert (
        count_shuffled_or_written_rows(
            lambda: dfs.append(read_records(spark, str(path)))
        )
        < 25_000
    )
    assert [row.fields for row in dfs[0].orderBy("place").collect()] == records
