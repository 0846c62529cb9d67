from dataclasses import asdict
from pathlib import Path

import pytest

from outreach.queries.campaign import INVOICE_RUN
from outreach.settings import BRUSSELS, WALLONIE, Settings, SettingsError
from tests.support.tables import SETTINGS

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
REQUIRED_SETTINGS = {
    "org": "A",
    "opt_out_signal": "B",
    "digital_channel": "C",
    "reminder_prefix": "D",
}


def test_example_configs_match_sample_campaign_settings():
    assert Settings.from_file(EXAMPLES_DIR / "reminders.toml") == SETTINGS
    assert Settings.from_file(EXAMPLES_DIR / "invoices.toml") == INVOICE_RUN.settings


@pytest.mark.parametrize("name", REQUIRED_SETTINGS)
def test_rejects_missing_or_blank_required_setting(name):
    incomplete_settings = {
        key: value for key, value in REQUIRED_SETTINGS.items() if key != name
    }
    for values in (incomplete_settings, {**incomplete_settings, name: ""}):
        with pytest.raises(SettingsError, match=name):
            Settings.from_mapping(values)


@pytest.mark.parametrize(
    "wrong",
    [
        {"lookback": 12},
        {"lookback_months": 0},
        {"lookback_months": "18"},
        {"follow_up_scope": "some"},
        {"barred_codes": [750, 755]},
        {"statuses_before": "AB"},
        {"regions": []},
        {"regions": [asdict(BRUSSELS)] * 2},
        {"regions": [{"name": "North"}]},
        {"regions": [asdict(BRUSSELS) | {"name": "../North"}]},
        {"regions": [asdict(BRUSSELS) | {"merge": "first"}]},
        {"regions": [asdict(BRUSSELS) | {"provinces": 10}]},
        {"regions": [asdict(BRUSSELS) | {"keep_missing_code": "no"}]},
        {"regions": [asdict(BRUSSELS), asdict(BRUSSELS) | {"name": "BRUSSELS"}]},
    ],
)
def test_rejects_invalid_setting(wrong):
    with pytest.raises(SettingsError):
        Settings.from_mapping(REQUIRED_SETTINGS | wrong)


def test_filters_settings_by_region():
    assert SETTINGS.only("Wallonie").regions == (WALLONIE,)
    with pytest.raises(SettingsError, match="Flanders"):
        SETTINGS.only("Flanders")
