import pytest
from specimenflow.exports import sql
from specimenflow.exports.by_study import MANIFEST, STUDIES, run_export_by_study
from specimenflow.exports.rows import build_export_rows
from specimenflow.storage.scratch import materialize
from tests.compare import count_rows, to_local_path, records


@pytest.fixture(scope="module")
def exported(clinic):
    return materialize(build_export_rows(clinic))


def test_export_contains_expected_specimens_and_values(exported):
    rows = {row.inventory_id: row for row in records(exported)}
    assert set(rows) == set("T100 A101 A104 A106 A107 A108 A110 A201 T300 A301".split())
    assert (rows["A108"].vnumber, rows["A108"].sinventory_id) == (1, "T100")
    assert (rows["A101"].pos_label, rows["A101"].top_container) == ("FZ01A1", "Freezer")
    assert (rows["A107"].pos_label, rows["A107"].top_container) == ("ss03A1", None)
    unlocated = {barcode for barcode, row in rows.items() if row.pos_label is None}
    assert unlocated == {"T100", "A104", "A110", "A201", "T300"}


def test_refreshing_one_study_leaves_others_unchanged(clinic, exported, destination):
    first_release = run_export_by_study(clinic, destination)
    folders = dict(first_release.facts["folders"])
    assert folders["KDCS"].lower() != folders["kdcs"].lower()
    assert (to_local_path(folders["KDCS"]) / "draw_year=2020").is_dir()

    filtered = clinic.replace(
        specimens=clinic["specimens"].filter("id NOT IN (104, 301)")
    )
    second_release = run_export_by_study(filtered, destination, only=["kdcs"])
    assert dict(second_release.facts["folders"])["KDCS"] == folders["KDCS"]
    assert count_rows(second_release.read(STUDIES).drop("id")) == count_rows(
        exported.filter("inventory_id != 'A301'")
    )
    assert len(count_rows(second_release.read(STUDIES).select("id"))) == 9
    row_counts_df = second_release.read(MANIFEST).select("study", "row_count")
    assert set(count_rows(row_counts_df)) == {("KDCS", 8), ("kdcs", 1)}
