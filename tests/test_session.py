"""Tests for temporary Spark session settings and concurrent actions."""

import time

import pytest

from meterline.session import default_settings, run_concurrently, temporary_settings
from tests.samples import Outage, fail


def test_defaults_do_not_override_explicit_session_settings(spark):
    with temporary_settings(spark, {"meterline.chosen": "mine"}):
        with default_settings(
            spark, {"meterline.chosen": "default", "meterline.open": "default"}
        ):
            assert (
                spark.conf.get("meterline.chosen"),
                spark.conf.get("meterline.open"),
            ) == ("mine", "default")
        assert (
            spark.conf.get("meterline.chosen"),
            spark.conf.get("meterline.open", None),
        ) == ("mine", None)
    assert spark.conf.get("meterline.chosen", None) is None


def test_concurrent_actions_inherit_local_properties_and_finish_before_error_propagates(
    spark,
):
    captured_properties = []

    def slow_action():
        time.sleep(0.2)
        captured_properties.append(
            spark.sparkContext.getLocalProperty("meterline.caller")
        )

    spark.sparkContext.setLocalProperty("meterline.caller", "the test")
    with pytest.raises(Outage):
        run_concurrently(spark, [fail, slow_action])
    assert captured_properties == ["the test"]
