"""Session helpers: partition sizing and the shared work folder."""

from reachline.session import new_work_dir, shared_dir, size_partitions


def test_partition_sizing_follows_the_input(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        assert size_partitions(spark, 10 * 1024 ** 3) == 80
        assert spark.conf.get("spark.sql.shuffle.partitions") == "80"
        assert size_partitions(spark, 1) == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_work_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a = new_work_dir(spark, "job")
    assert a.startswith(root + "/reachline/job-") and a != new_work_dir(spark, "job")
