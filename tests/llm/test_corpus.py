from concurrent.futures import ThreadPoolExecutor
from threading import Event

from quadlake.llm import corpus

TIMEOUT_SECONDS = 60


def test_concurrent_writes_restore_shuffle_cleanup_conf(spark, monkeypatch):
    first_df = spark.range(1)
    second_df = spark.range(2)
    first_started, second_started = Event(), Event()
    original_value = spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF)

    def fake_stage(df):
        if df is first_df:
            first_started.set()
            second_started.wait(TIMEOUT_SECONDS)
        else:
            second_started.set()
            first_future.result(TIMEOUT_SECONDS)
        return spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF)

    monkeypatch.setattr(corpus, "stage", fake_stage)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(corpus.stage_and_release, first_df)
        first_started.wait(TIMEOUT_SECONDS)
        assert corpus.stage_and_release(second_df) == first_future.result() == "true"
    assert spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF) == original_value != "true"
