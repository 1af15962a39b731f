"""A test dataset whose job results are computed once and cached across tests."""

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import pyarrow.parquet as pq

from creditloom.jobs import JOBS
from creditloom.plans.run import Run
from creditloom.screening.matrix import build_cohort_matrix
from tests.support.compare import connect_duckdb, defined

# Query planning dominates runtime on small tables, so several jobs can run concurrently on the same cores.
_POOL = ThreadPoolExecutor(4)


class LoanBook:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self._started = {}
        self._results = {}

    def _compute(self, job_name):
        return JOBS[job_name](self.spark, self.folder).toArrow()

    def start(self, job_name):
        """Compute a job's result in the background."""
        self._started[job_name] = _POOL.submit(self._compute, job_name)

    def cancel(self):
        for future in self._started.values():
            future.cancel()

    def result(self, job_name):
        if job_name not in self._results:
            has_started = (
                job_name in self._started and not self._started[job_name].cancel()
            )
            self._results[job_name] = (
                self._started[job_name].result()
                if has_started
                else self._compute(job_name)
            )
        return self._results[job_name]

    def input(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet")

    def defined(self, name):
        return defined(self.database, name)

    @cached_property
    def database(self):
        return connect_duckdb(self.folder)

    @cached_property
    def matrix(self):
        return build_cohort_matrix(Run(self.spark, self.folder))
