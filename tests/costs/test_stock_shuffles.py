from specimenflow.plans.stock import get_stored_specimens
from tests.costs.plans import count_shuffles_with_columns


def test_stored_specimens_are_not_shuffled_for_container_join(large):
    assert count_shuffles_with_columns([get_stored_specimens(large)], "quantity") == 3
