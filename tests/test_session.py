"""Session helpers: the shared work folder and the temporary Arrow batch setting."""

from portflow.session import ARROW_BATCH_KEY, arrow_batch_rows, checkpoint_root, tune_for_scale, work_folder


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_arrow_batch_setting_is_restored(spark):
    before = spark.conf.get(ARROW_BATCH_KEY, None)
    with arrow_batch_rows(spark, 3):
        assert spark.conf.get(ARROW_BATCH_KEY) == "3"
    assert spark.conf.get(ARROW_BATCH_KEY, None) == before


def test_tune_for_scale_sets_adaptive_options(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        tune_for_scale(spark, shuffle_partitions=16)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
