import pytest

from serieslake.llm.staging import BROADCAST_SETTING


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable broadcast joins to force the shuffle joins a large corpus would use."""
    set_conf(BROADCAST_SETTING, "-1")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
