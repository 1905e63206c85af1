from datetime import UTC, date, datetime

import pytest
from fridayrank.settings import RUN_DATE_ENV_VAR, get_default_run_date


def test_run_date_defaults_to_today_unless_env_var_is_set(monkeypatch):
    monkeypatch.setenv(RUN_DATE_ENV_VAR, "2020-02-29")
    assert get_default_run_date() == date(2020, 2, 29)
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    assert (
        datetime.now(UTC).date() <= get_default_run_date() <= datetime.now(UTC).date()
    )
