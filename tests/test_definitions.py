"""Compare each job expressible in SQL with its reference query on sample, edge-case and empty inputs."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import write_export
from tests.compare import (
    CLUSTER_LIKE_CONF,
    REFERENCE_QUERIES,
    assert_matches_sql,
    settings,
)
from tillhouse.catalog import JOBS
from tillhouse.model import EXPORTED_TABLES


def run_selected_jobs(request, spark, export_dir: str) -> dict[str, Future]:
    """Run the selected tests' jobs concurrently, since each leaves most cores idle on small tables."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names.sort(key=lambda name: "load" not in name)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, export_dir).toArrow(), JOBS[name])
            for name in names
        }


@pytest.fixture(scope="module")
def empty_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("empty"),
        **{table.name: [] for table in EXPORTED_TABLES}
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_export):
    return run_selected_jobs(request, spark, sample_export)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_export):
    with settings(spark, CLUSTER_LIKE_CONF):
        return run_selected_jobs(request, spark, awkward_export)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_export):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        return run_selected_jobs(request, spark, empty_export)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_export(sample_results, sample_export, name):
    assert_matches_sql(
        sample_results[name].result(), REFERENCE_QUERIES[name], sample_export
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases_across_partitions(
    awkward_results, awkward_export, name
):
    result = awkward_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, REFERENCE_QUERIES[name], awkward_export)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(empty_results, empty_export, name):
    result = empty_results[name].result()
    if name in REFERENCE_QUERIES:
        assert_matches_sql(result, REFERENCE_QUERIES[name], empty_export)
    else:
        assert result.num_rows == 0
