"""Look-ups by user read few of the stored files and find every event."""

from __future__ import annotations

import glob

from clickflow.plans import warehouse
from clickflow.sources import by_user
from tests.conftest import assert_same_rows, data_dir


def test_a_user_is_found_in_few_files(spark, scratch):
    silver = warehouse.table(spark, data_dir("sf0.01"), "silver_events")
    by_user.store_by_user(silver, f"{scratch}/t", buckets=16)
    rare = silver.groupBy("user_id").count().orderBy("count", "user_id").first().user_id
    found = by_user.user_history(spark, f"{scratch}/t", [rare, rare, "User_1", "nobody"])
    assert_same_rows(found.collect(), silver.filter(silver.user_id == rare).collect())
    # The scan lists the folders of the three ids only.
    one = by_user.user_history(spark, f"{scratch}/t", [rare])
    assert "PartitionFilters: [isnotnull(user_bucket_of_16" in one._jdf.queryExecution().toString()
    folders = {r.file.rsplit("/", 2)[1] for r in one.selectExpr("_metadata.file_path AS file").collect()}
    assert len(folders) == 1 and len(glob.glob(f"{scratch}/t/{folders.pop()}/*.parquet")) * 4 < len(glob.glob(f"{scratch}/t/*/*.parquet"))


def test_all_users_together_are_the_whole_table(spark, scratch):
    silver = warehouse.table(spark, data_dir("sf0.001"), "silver_events")
    by_user.store_by_user(silver, f"{scratch}/t", buckets=4)
    users = [r.user_id for r in silver.select("user_id").distinct().collect()]
    by_list = by_user.user_history(spark, f"{scratch}/t", users[:by_user.LISTED])
    by_join = by_user.user_history(spark, f"{scratch}/t", [*users, *(f"absent {n}" for n in range(by_user.LISTED))])
    assert_same_rows(by_join.collect(), silver.collect())
    assert by_list.columns == by_join.columns == silver.columns
    assert by_user.user_history(spark, f"{scratch}/t", []).count() == 0
