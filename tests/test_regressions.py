"""Cases that are easy to get wrong: quoting, overflow, copies, ties, partial models, two table folders."""

from __future__ import annotations

import csv
import io

import pytest

from sparkrec.operators import als, prepare
from sparkrec.session import run_folder, tables_folder


def test_copies_of_a_row_split_independently(spark):
    same = spark.createDataFrame([(1, 1, 4.0, 5)] * 400, "user_id long, item_id long, rating float, ts long")
    sides = dict(prepare.random_split(same).groupBy("side").count().collect())
    assert 280 <= sides["train"] <= 360 and sum(sides.values()) == 400


def test_partial_model_does_not_load(spark, scratch_dir):
    rows = [(u, i, float((u * i) % 5 + 1), 0) for u in range(12) for i in range(9)]
    model = als.fit_als(spark.createDataFrame(rows, "user_id long, item_id long, rating float, ts long"))
    als.save_model(model, f"{scratch_dir}/m")
    assert als.load_model(f"{scratch_dir}/m").userFactors.count() == 12
    model.userFactors.limit(5).write.mode("overwrite").parquet(f"{scratch_dir}/m/userFactors")
    with pytest.raises(ValueError, match="incomplete"):
        als.load_model(f"{scratch_dir}/m")


def test_output_of_two_table_folders_is_apart(spark):
    assert run_folder(spark, "/a/sf1") != run_folder(spark, "/b/sf1")
    assert tables_folder(spark, "/a/sf1/") == tables_folder(spark, "/a/sf1")
