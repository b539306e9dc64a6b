"""Ingest, idempotent loads, backups, layouts and audit search."""

import pytest

from conftest import assert_matches_sql
from ledgerframe.plans import audit
from ledgerframe.sources.tables import read_table


@pytest.mark.parametrize("name", ["audit_json_terms", "audit_term_search"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_audit_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_matches_sql(getattr(audit, f"run_{name}")(spark, d), d, getattr(audit, f"{name.upper()}_SQL"))
