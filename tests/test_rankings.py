"""The ten ranking answers against reference SQL run in DuckDB, in order."""

from __future__ import annotations

import pytest

from flowlake import jobs
from flowlake.operators.rankings import RANKINGS, ranking_sql
from tests.helpers import duck, norm_rows

TABLES = ["migration_staged", "remittance_staged", "country_ref"]


@pytest.mark.parametrize("name", sorted(RANKINGS))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_ranking_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder, TABLES).execute(ranking_sql(name)).fetchall()
    assert norm_rows(got) == norm_rows(want)
