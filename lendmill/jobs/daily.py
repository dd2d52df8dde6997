"""Daily pipeline that runs all six jobs, from file ingestion to the KPI refresh."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target

from lendmill.jobs.ingest import ingest
from lendmill.jobs.refresh import refresh_features, refresh_kpis, refresh_master
from lendmill.jobs.setup import set_up
from lendmill.sources.feeds import CUSTOMERS, LOANS, SNAPSHOTS
from lendmill.warehouse import Counts, Run, Warehouse


def run_daily(warehouse: Warehouse, landing: str, run: Run) -> dict[str, Counts]:
    """Run the six jobs, concurrently where independent, and return row counts by target table.

    A failed job is logged and its downstream jobs are skipped. The other jobs finish before
    the error is raised. Retrying the same ``run`` performs only the remaining work.
    """
    set_up(warehouse)
    with ThreadPoolExecutor(max_workers=6) as executor:

        def submit(
            job: Callable[[], Counts], upstream: tuple[Future, ...] = ()
        ) -> Future:
            @inheritable_thread_target(warehouse.spark)
            def wait_and_run() -> Counts:
                for dependency in upstream:
                    dependency.result()
                return job()

            return executor.submit(wait_and_run)

        customers = submit(lambda: ingest(warehouse, CUSTOMERS, landing, run))
        snapshots = submit(lambda: ingest(warehouse, SNAPSHOTS, landing, run))
        loans = submit(lambda: ingest(warehouse, LOANS, landing, run))
        master = submit(lambda: refresh_master(warehouse, run), upstream=(customers,))
        features = submit(
            lambda: refresh_features(warehouse, run), upstream=(snapshots, loans)
        )
        kpis = submit(lambda: refresh_kpis(warehouse, run), upstream=(features,))

    return {
        warehouse.silver(CUSTOMERS).name: customers.result(),
        warehouse.silver(SNAPSHOTS).name: snapshots.result(),
        warehouse.silver(LOANS).name: loans.result(),
        warehouse.master.name: master.result(),
        warehouse.features.name: features.result(),
        warehouse.kpis.name: kpis.result(),
    }
