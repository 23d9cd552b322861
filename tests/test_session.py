"""Where stored tables go."""

from __future__ import annotations

from dispatchlens.session import output_root, shared_dir
from dispatchlens.sources.sinks import path_exists, table_complete, write_table


def test_outputs_live_under_the_shared_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder
    a = output_root(spark, "/data/marketplace")
    assert a.startswith(folder + "/dispatchlens/")
    assert output_root(spark, "/data/marketplace/") == a
    assert output_root(spark, "/data/other") != a


def test_table_completeness_marker(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not path_exists(spark, path) and not table_complete(spark, path)
    write_table(spark.range(3), path, ["id"])
    assert table_complete(spark, path)
    assert spark.read.parquet(path).count() == 3
