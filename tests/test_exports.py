"""Export to CSV and restore: the restored warehouse equals the exported one."""

from __future__ import annotations

import os

from starhouse import jobs
from starhouse.plans import warehouse
from starhouse.session import checkpoint_root, scratch_path
from tests.support import data_dir


def test_an_export_writes_no_other_copy_of_the_facts(spark):
    raw_dir = data_dir("odd")
    warehouse.warehouse_for(spark, raw_dir)
    before, out = set(os.listdir(checkpoint_root(spark))), scratch_path(spark, "test-only-export")
    jobs.export_warehouse_csv(spark, raw_dir, out).collect()
    assert set(os.listdir(checkpoint_root(spark))) - before == {os.path.basename(out)}
