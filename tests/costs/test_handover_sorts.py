import re

from specimenflow.maintenance.handover import run_handover
from tests.compare import get_executed_plan
from tests.costs.plans import written_tables


def test_package_members_use_id_as_leading_sort_key(large, destination):
    with written_tables() as written_dfs:
        run_handover(large, destination)
    leading_keys = {
        key
        for df in written_dfs
        for key in re.findall(r"Sort \[(\w+)#", get_executed_plan(df))
    }
    assert "_id" in leading_keys and not leading_keys & {"_study", "_kind"}
