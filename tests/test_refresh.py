"""The batch refresh writes the same rows as the individual jobs."""

from __future__ import annotations

from dispatchlens import jobs
from dispatchlens.refresh import refresh_reports
from tests.compare import assert_frames_match
from tests.conftest import table_dir

# Approximate percentiles may merge their sketches differently when the
# input is partitioned differently; they are checked against exact answers
# elsewhere.
NOT_EXACT = {"approx_delay_quantiles"}


def test_refresh_matches_the_jobs(spark, tmp_path):
    data = table_dir("odd")
    out = str(tmp_path / "reports")
    manifest = {r.report: r.row_count for r in refresh_reports(spark, data, out).collect()}
    assert len(manifest) >= 50
    for name, count in manifest.items():
        stored = spark.read.parquet(f"{out}/{name}")
        assert count == stored.count(), name
        if name in NOT_EXACT:
            continue
        expected = getattr(jobs, name)(spark, data)
        assert_frames_match(stored.toPandas(), expected.toPandas())
