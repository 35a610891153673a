"""Check that each report with a SQL definition matches it on realistic, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from boxtally.catalog import catalog
from boxtally.definitions import get_definition_sql, has_definition
from tests.compare import assert_matches_sql

FUNCTIONS_WITH_DEFINITIONS = {
    name: function for name, function in catalog().items() if has_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_shop, messy_shop, empty_shop):
    """Run the selected comparisons in a thread pool, since running them serially leaves most cores idle."""
    source_dirs = {"sample": sample_shop, "messy": messy_shop, "empty": empty_shop}

    def compare(name: str, shop: str) -> None:
        assert_matches_sql(
            FUNCTIONS_WITH_DEFINITIONS[name](spark, source_dirs[shop]),
            source_dirs[shop],
            get_definition_sql(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["shop"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", FUNCTIONS_WITH_DEFINITIONS)
def test_report_matches_sql_definition(comparisons, name, shop):
    comparisons[name, shop].result()
