"""End-to-end refresh from a folder of CSV exports to tested marts.

Each table records the inputs it was built from. Rerunning after an interruption therefore rebuilds only
stale tables, and rerunning after a successful refresh rebuilds nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from subtally.models.graph import Models
from subtally.operators.concurrent import side_by_side
from subtally.operators.frames import create_small_df
from subtally.plans.build import (
    MART_CONTROL_COLUMNS,
    build_ready_marts,
    compute_control_totals,
    rebuild_marts,
)
from subtally.plans.load import LoadResult, load_folder
from subtally.quality.suite import (
    WAREHOUSE_TESTS,
    DataTest,
    SuiteResult,
    Verdict,
    run_tests,
)
from subtally.sources.csv_files import CsvDropFolder
from subtally.sources.raw import SOURCE_COLUMNS
from subtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the persisted `report` (one row per stage and object) plus the load and test results."""

    report: DataFrame
    loads: Sequence[LoadResult]
    tests: SuiteResult


def refresh_warehouse(
    drop_folder: CsvDropFolder,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    tests: Sequence[DataTest] = WAREHOUSE_TESTS
) -> RefreshResult:
    """Load the drop folder, rebuild the marts and test the stored tables. Test failures do not roll back writes.

    Each source with malformed lines gets an extra report row with stage 'reject' and the rejected line count.
    """
    # A strict build needs every source loaded before it writes anything.
    load_results = (
        load_folder(drop_folder, warehouse)
        if strict
        else _load_and_build_ready_marts(drop_folder, warehouse)
    )
    rebuild_marts(warehouse, strict=strict, resume=True)

    report = warehouse.report("refresh")
    inputs = {
        "marts": [warehouse.mart(name).version() for name in MART_CONTROL_COLUMNS],
        "tests": repr(tuple(tests)),
    }

    def get_test_results() -> SuiteResult:
        if report.notes().get("inputs") == inputs:
            return SuiteResult(
                [Verdict(*verdict) for verdict in report.notes()["verdicts"]]
            )
        return check_warehouse(warehouse, tests)

    jobs = [get_test_results, lambda: compute_control_totals(warehouse).collect()]
    suite_result, control_totals = side_by_side(
        warehouse.spark, lambda job: job(), jobs
    )
    report_rows = [
        *(
            (
                "load",
                load.source,
                load.row_count,
                "ok" if load.status == "loaded" else load.status,
            )
            for load in load_results
        ),
        *(
            ("reject", load.source, load.rejected_lines, "fail")
            for load in load_results
            if load.rejected_lines
        ),
        *(("build", mart.mart_name, mart.row_count, "ok") for mart in control_totals),
        *(
            ("test", test.name, test.failures, "ok" if test.passed else "fail")
            for test in suite_result.verdicts
        ),
    ]
    report_df = create_small_df(
        warehouse.spark,
        report_rows,
        "stage string, object_name string, row_count bigint, status string",
    )
    report.replace(
        report_df.coalesce(1), {"inputs": inputs, "verdicts": suite_result.verdicts}
    )
    return RefreshResult(report.read(), load_results, suite_result)


def check_warehouse(
    warehouse: Warehouse, tests: Sequence[DataTest] = WAREHOUSE_TESTS
) -> SuiteResult:
    """Run data tests against the stored marts and the staging views over the stored raw layer."""
    models = Models(
        warehouse.read_raw,
        lambda name: warehouse.mart(name).read(),
        warehouse.current_merge,
    )
    return run_tests(models.named, warehouse.report("violations"), tests)


def _load_and_build_ready_marts(
    drop_folder: CsvDropFolder, warehouse: Warehouse
) -> list[LoadResult]:
    """Load all sources, building facts without waiting for customers, whose multiline notes need extra passes."""

    def load_group(sources: Sequence[str]) -> list[LoadResult]:
        results = load_folder(drop_folder, warehouse, sources)
        if "customers" not in sources:
            build_ready_marts(
                warehouse,
                [source for source in sources if warehouse.raw(source).exists()],
            )
        return results

    source_groups = [
        ["customers"],
        [source for source in SOURCE_COLUMNS if source != "customers"],
    ]
    return [
        result
        for results in side_by_side(warehouse.spark, load_group, source_groups)
        for result in results
    ]
