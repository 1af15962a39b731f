"""Helpers for measuring how much of a published table a job scans."""

from creditloom.sources.published import PublishedTable


def record_table_reads(monkeypatch, output_path):
    """Return a list that records (table, version, predicate) for every read of a table under ``output_path``."""
    original_read, reads = PublishedTable.read, []

    def recording_read(table, where="TRUE"):
        if table.path.startswith(str(output_path)):
            reads.append((table, table.version(), where))
        return original_read(table, where)

    monkeypatch.setattr(PublishedTable, "read", recording_read)
    return reads


def measure_scan_fraction(table, version, predicate):
    """Return the fraction of a table version's rows that the Parquet scan outputs with ``predicate`` pushed down."""
    version_df = table.spark.read.parquet(
        *(f"{table.path}/{folder}" for folder in version.folders)
    )
    execution = version_df.filter(predicate)._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
        / version_df.count()
    )
