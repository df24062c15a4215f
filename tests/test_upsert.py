import pytest

from workflux.operators.upsert import BatchKeyError, check_batch_keys, keyed_upsert

TARGET = [("a", "open", "x"), ("b", "open", "y"), ("c", "open", "z")]
BATCH = [("b", "closed"), ("c", None), ("d", "open")]
MERGED = {("a", "open", "x"), ("b", "closed", "y"), ("c", None, "z"), ("d", "open", None)}


def test_columns_outside_the_batch_keep_their_values(spark):
    target = spark.createDataFrame(TARGET, "guid string, status string, detailed_description string")
    batch = spark.createDataFrame(BATCH, "guid string, status string")
    once = keyed_upsert(target, batch)
    assert {tuple(r) for r in once.collect()} == MERGED
    assert {tuple(r) for r in keyed_upsert(once, batch).collect()} == MERGED
    assert {tuple(r) for r in keyed_upsert(once, batch.limit(0)).collect()} == MERGED


@pytest.mark.parametrize("keys", [["a", None], ["a", "b", "a"]])
def test_null_and_repeated_keys_are_rejected(spark, keys):
    with pytest.raises(BatchKeyError):
        check_batch_keys(spark.createDataFrame([(k,) for k in keys], "guid string"))
