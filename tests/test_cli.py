"""The command-line runner resolves jobs by module and name."""

import pytest

from ledgerflow.__main__ import resolve
from ledgerflow.jobs import models


def test_resolves_a_job():
    assert resolve("models.fact_sales") is models.fact_sales


@pytest.mark.parametrize("bad", ["fact_sales", "nowhere.fact_sales", "models.no_such_job", "models._private"])
def test_rejects_unknown_jobs(bad):
    with pytest.raises(SystemExit):
        resolve(bad)
