"""Totals that overflow 64 bits must never silently become null."""

import json

import pytest

from chainsieve import schemas
from chainsieve.jobs.stored_profiles import store_profiles
from chainsieve.operators.features import build_features_and_metadata
from chainsieve.operators.profiles import network_profile
from chainsieve.operators.service_log import data_access_report, parse_log
from chainsieve.session import create_small_df
from tests.support import transaction


@pytest.fixture
def gas_guzzlers(spark):
    return create_small_df(
        spark, [transaction(gas_used=2**62)] * 2, schemas.TRANSACTION
    )


def test_reports_raise_error_containing_total_on_overflow(spark, gas_guzzlers):
    with pytest.raises(Exception, match=f"total_gas_used is {2**63}"):
        network_profile(gas_guzzlers).collect()
    # These log lines are synthetic test data.
    lines = enumerate(
        [json.dumps({"event_type": "data_access", "data_size": 2**62})] * 2
    )
    with pytest.raises(Exception, match=f"total_data_size is {2**63}"):
        data_access_report(
            parse_log(create_small_df(spark, lines, schemas.SERVICE_LOG))
        ).collect()


def test_jobs_that_only_record_total_warn_and_continue_on_overflow(
    gas_guzzlers, output, caplog
):
    features_df, metadata = build_features_and_metadata(gas_guzzlers)
    store_profiles(gas_guzzlers, output)
    assert (features_df.count(), metadata["total_gas_used"]) == (2, None)
    assert caplog.text.count("total_gas_used exceeds 64 bits") == 2
