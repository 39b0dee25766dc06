import threading

from cytotally.plans import comparison, frequencies, publishing
from cytotally.queries import reporting


def test_frequencies_are_published_concurrently_with_statistics(
    spark, odd_dir, monkeypatch
):
    publish_started = threading.Event()
    wait_results = []
    original_save = publishing.save
    original_save_statistics = comparison.save_statistics

    def signal_and_save(dataset, *args):
        if dataset.name == publishing.OUTPUT_FILE_NAMES[frequencies.FREQUENCIES]:
            publish_started.set()
        original_save(dataset, *args)

    def wait_and_save_statistics(*args):
        wait_results.append(publish_started.wait(30))
        return original_save_statistics(*args)

    monkeypatch.setattr(publishing, "save", signal_and_save)
    monkeypatch.setattr(comparison, "save_statistics", wait_and_save_statistics)
    assert (
        reporting.reports_publish(spark, odd_dir)
        .filter("row_count IS NOT NULL")
        .count()
        == 11
    )
    assert wait_results == [True]
