"""Test that every query with a matching `..._SQL` constant returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from fleetgauge import queries
from fleetgauge.queries import detection, diagnostics, reports
from tests.support.compare import assert_same_rows


def _find_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for attr_name, statement in vars(module).items():
            if attr_name.endswith("_SQL"):
                name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(module, name, statement, id=name)


@pytest.mark.parametrize(("module", "name", "statement"), list(_find_sql_queries()))
def test_query_matches_its_sql(spark, data_dir, sql, module, name, statement):
    result = getattr(module, name)(spark, data_dir)
    expected = sql(statement)
    assert result.columns == expected.column_names
    is_ordered = module is reports and "ORDER BY" in statement
    assert_same_rows(result, expected, ordered=is_ordered)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (detection.device_hour_baselines, detection.DEVICE_HOUR_BASELINES_SQL),
        (detection.detect_by_location, detection.DETECT_BY_LOCATION_SQL),
        (diagnostics.event_time_rescoring, diagnostics.EVENT_TIME_RESCORING_SQL),
    ],
    ids=["baselines", "by_location", "rescoring"],
)
def test_query_matches_sql_with_skewed_groups(
    spark, data_dir, sql, max_group_rows, query, statement
):
    with max_group_rows(25):
        assert_same_rows(query(spark, data_dir), sql(statement))
