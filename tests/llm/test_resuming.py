"""Test which pipeline steps are rerun after a failure or an input change."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from creditloom.llm.resuming import Step, fingerprint_files, publish_steps


def test_reruns_only_incomplete_changed_and_downstream_steps(session, tmp_path):
    def run_pipeline(offset, final_expr="-id"):
        executed_steps = []

        def make_step(name, expr, *fingerprints):
            def transform(df):
                executed_steps.append(name)
                return df.selectExpr(f"bigint({expr}) AS id")

            return Step(name, transform, fingerprints)

        steps = [
            make_step("doubled", "2 * id"),
            make_step("shifted", f"id + {offset}", str(offset)),
            make_step("negated", final_expr),
        ]
        result_df = publish_steps(
            session.range(2, numPartitions=1), steps, str(tmp_path)
        )
        return sorted(row.id for row in result_df.collect()), executed_steps

    with pytest.raises(PySparkException, match="stopped halfway"):
        run_pipeline(1, final_expr="IF(id = 1, id, raise_error('stopped halfway'))")
    assert run_pipeline(1) == ([-3, -1], ["negated"])
    assert run_pipeline(1) == ([-3, -1], [])
    assert run_pipeline(5) == ([-7, -5], ["shifted", "negated"])


def test_fingerprint_changes_when_files_are_added_or_overwritten(session, tmp_path):
    fingerprints = [fingerprint_files(session, str(tmp_path))]
    for name, n_rows in (("a", 1), ("b", 1), ("a", 100)):
        pq.write_table(
            pa.table({"doc_id": range(n_rows)}), tmp_path / f"{name}.parquet"
        )
        fingerprints.append(fingerprint_files(session, str(tmp_path)))
    assert (
        len(set(fingerprints)) == 4
        and fingerprint_files(session, str(tmp_path)) == fingerprints[-1]
    )
