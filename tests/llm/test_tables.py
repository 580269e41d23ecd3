"""Handing texts to Python tasks in small batches."""

from agroclim.llm.tables import BATCH_BYTES, BATCH_LIMIT, in_small_batches


def test_batches_are_small_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    in_small_batches(session.range(1))
    assert session.conf.get(BATCH_LIMIT) == str(BATCH_BYTES)
    session.conf.set(BATCH_LIMIT, "9m")
    in_small_batches(session.range(1))
    assert session.conf.get(BATCH_LIMIT) == "9m"
