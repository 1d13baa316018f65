import pytest
from pyspark.sql.functions import broadcast


@pytest.fixture
def large(clinic, configure):
    """Return the clinic inventory, planned as if only code lists were small enough to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return clinic.replace(code_lists=broadcast(clinic["code_lists"]))
